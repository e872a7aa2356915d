"""CRM jobs: cleaning and loading purchase exports, and building and refreshing the customer profile."""

import logging
from datetime import date
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    isnull,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from tillwise.config import DEFAULT_RULES, CustomerRules
from tillwise.customers.cleaning import (
    PURCHASE_COLUMNS,
    clean_once,
    clean_purchases,
    get_sampled_purchases,
    compute_outlier_threshold,
    get_rejected_purchases,
    build_amount_histogram,
    trim_outliers,
)
from tillwise.customers.profile import PROFILE_COLUMNS, customer_profile
from tillwise.functions.dates import month_start
from tillwise.functions.numbers import sum_money
from tillwise.models.outlook import customer_outlook
from tillwise.operators.joins import lookup_join, merge_join
from tillwise.operators.ordering import SlicedOrder
from tillwise.session import materialize
from tillwise.sources.exports import (
    EXPORT_COLUMNS,
    LOADED,
    parse_file_headers,
    find_incomplete_headers,
    loaded_purchases,
    parse_lines_by_header,
    parse_export_lines,
    get_rejected_lines,
)
from tillwise.sources.store import DELETED_COLUMN, TableStore, append, replace, upsert

log = logging.getLogger(__name__)


def write_clean_purchases(
    store: TableStore, raw: DataFrame, strict: bool = False
) -> None:
    """Overwrite ``purchases`` with an export's clean rows, and ``quarantine`` with its rejected rows and reasons."""
    store.commit(
        {
            "purchases": replace(clean_purchases(raw, strict)),
            "quarantine": replace(get_rejected_purchases(raw)),
        }
    )


def write_customer_profile(
    store: TableStore,
    raw: DataFrame,
    rules: CustomerRules = DEFAULT_RULES,
    file_format: str = "parquet",
    strict: bool = False,
) -> None:
    """Run the full CRM job: overwrite ``customer_profile`` (Parquet or CSV) and the ``quarantine`` of rejected rows."""
    cleaned = clean_once(raw, strict)
    profile = _build_trimmed_profile(cleaned, build_amount_histogram(cleaned), rules)
    store.commit(
        {
            "customer_profile": replace(profile, file_format=file_format),
            "quarantine": replace(get_rejected_purchases(raw)),
        }
    )


def write_customer_outlook(
    store: TableStore, raw: DataFrame, cutoff: date | None = None
) -> None:
    """Write each customer's churn risk and expected revenue for the 90 days from ``cutoff``.

    The cutoff defaults to the day after the latest purchase. Each cutoff gets its own table, such as
    ``outlook_2026_01_01``, so a rerun never overwrites the results for another cutoff.
    """
    cleaned = clean_purchases(raw)
    cutoff = cutoff or cleaned.agg(date_add(F.max("purchased_at"), 1)).first()[0]
    if not cutoff:
        raise ValueError("without any purchase, a cut-off must be given")
    store.commit(
        {f"outlook_{cutoff:%Y_%m_%d}": replace(customer_outlook(cleaned, cutoff))}
    )


def load_export_files(store: TableStore, lines: DataFrame) -> None:
    """Overwrite ``purchases`` with the valid lines of the export files.

    Rejected lines go to ``quarantine`` and files with a missing header column to ``incomplete_headers``.
    ``line_counts`` accounts for every line by file and outcome.
    """
    parsed = materialize(parse_export_lines(lines))
    store.commit(
        {
            "purchases": replace(loaded_purchases(parsed)),
            "quarantine": replace(get_rejected_lines(parsed)),
            "incomplete_headers": replace(find_incomplete_headers(lines)),
            "line_counts": replace(
                parsed.groupBy("file_name", "outcome").agg(count("*").alias("lines"))
            ),
        }
    )


def load_exports_by_heading(store: TableStore, lines: DataFrame) -> None:
    """Overwrite ``purchases`` with the valid lines of the export files, resolving columns by header name.

    The profile job accepts that table's directory as input. ``row_key`` numbers the lines by file and position. All
    other lines go to ``quarantine`` with their raw text and outcome, and ``missing_headings`` lists the files with
    missing header columns.
    """
    headers = materialize(parse_file_headers(lines))
    is_loaded = col("outcome") == LOADED
    lineage_cols = ["file_name", "line_no", "line_id"]
    parsed = materialize(
        parse_lines_by_header(lines, headers).withColumn(
            "raw_text", when(~is_loaded, col("raw_text"))
        )
    )
    loaded = parsed.filter(is_loaded).select(*EXPORT_COLUMNS, *lineage_cols)
    store.commit(
        {
            "purchases": replace(
                SlicedOrder.of(loaded, [], lineage_cols).row_number(loaded, "row_key")
            ),
            "quarantine": replace(parsed.filter(~is_loaded)),
            "missing_headings": replace(
                headers.filter(size("missing") > 0).select("file_name", "missing")
            ),
        }
    )


def add_nightly_exports(store: TableStore, raw: DataFrame) -> None:
    """Append the exports in ``raw`` that are not yet loaded to ``purchases``, partitioned by purchase month.

    ``raw`` must contain complete exports. File exports are identified by path and content, table exports by
    ``exported_at``. An export's rows, its ``quarantine`` rows and its ``loaded_exports`` entry are committed
    atomically, so failures and reruns never lose or duplicate a row. Late-arriving rows only add files to older
    partitions.
    """
    export_id_col = "exported_at"
    max_row_key = store.progress.get("keys_used", 0)
    if "file_id" in raw.columns:
        # Files have no row keys of their own and line numbering restarts at 1 on every run, so offset the keys.
        export_id_col = "file_id"
        raw = raw.withColumn("row_key", col("row_key") + max_row_key)
        max_row_key = raw.agg(F.max("row_key")).first()[0] or max_row_key
    if "loaded_exports" in store:
        raw = lookup_join(
            raw,
            store.read("loaded_exports").select(export_id_col),
            [export_id_col],
            "left_anti",
        )
    cleaned = clean_purchases(raw, keep=["exported_at"]).withColumn(
        "purchase_month", month_start(col("purchased_at"))
    )
    store.commit(
        {
            "purchases": append(cleaned, partition_by=["purchase_month"]),
            "quarantine": append(get_rejected_purchases(raw)),
            "loaded_exports": append(
                raw.groupBy(export_id_col).agg(count("*").alias("row_count"))
            ),
        },
        keys_used=max_row_key,
    )


def summarize_months(purchases: DataFrame) -> DataFrame:
    """Summarize the incrementally loaded purchases and their source exports by month."""
    return purchases.groupBy("purchase_month").agg(
        count("*").alias("row_count"),
        count_distinct("email").alias("customers"),
        sum_money("amount").alias("amount_sum"),
        count_distinct("exported_at").alias("export_count"),
        F.max("exported_at").alias("last_exported_at"),
    )


def refresh_customer_profile(
    store: TableStore,
    raw: DataFrame,
    lines: DataFrame,
    rules: CustomerRules = DEFAULT_RULES,
) -> None:
    """Refresh the stored ``customer_profile`` with the export files in ``lines`` that are not yet loaded.

    ``raw`` is the base export, used to build the initial profile if none exists. The outlier threshold and the score
    boundaries depend on all customers, so the profile is fully recomputed, but only changed rows are upserted.
    ``profile_changes`` records whether each customer was inserted, deleted, moved to another segment or kept. Changing
    ``rules`` also triggers a recompute. Each stored row has a ``digest``, so change detection does not need to read the
    long sequence columns.
    """

    def build_profile_with_digest(
        cleaned: DataFrame, histogram: DataFrame
    ) -> DataFrame:
        profile = _build_trimmed_profile(cleaned, histogram, rules)
        return profile.withColumn(
            "digest", xxhash64(*PROFILE_COLUMNS, *map(isnull, PROFILE_COLUMNS))
        )

    base_purchases = clean_once(raw)
    # Computed lazily and cached: both profiles share this histogram, and an up-to-date store does not need it.
    get_base_histogram = cache(lambda: build_amount_histogram(base_purchases))
    if "customer_profile" not in store:
        store.commit(
            {
                "customer_profile": upsert(
                    build_profile_with_digest(base_purchases, get_base_histogram()),
                    ["email"],
                )
            },
            rules=repr(rules),
        )
    _ingest_export_files(store, lines)
    if not store.progress.get("profile_is_stale") and store.progress.get(
        "rules"
    ) == repr(rules):
        log.info("no new export files; the profile under %s is up to date", store.root)
        return

    # Break timestamp ties with the base export first, then files by name, regardless of arrival order.
    row_key = struct("file_name", "line_no")
    purchases = base_purchases.withColumns(
        {"file_name": lit(""), "line_no": col("row_key")}
    ).drop("row_key")
    purchases = purchases.unionByName(store.read("later_purchases")).withColumn(
        "row_key", row_key
    )
    base_row_key = struct(
        lit("").alias("file_name"), col("drawn.row_key").alias("line_no")
    )
    histogram = get_base_histogram().withColumn(
        "drawn", col("drawn").withField("row_key", base_row_key)
    )
    histogram = histogram.unionByName(
        build_amount_histogram(
            store.read("later_purchases").withColumn("row_key", row_key)
        )
    )
    new_profile = build_profile_with_digest(
        purchases.select(*PURCHASE_COLUMNS), histogram
    )
    diff = materialize(_compare_profiles(store.read("customer_profile"), new_profile))
    report_cols = (
        "rfm_segment",
        "recency",
        "frequency",
        "monetary",
        "churn_flag",
        "clv",
    )
    store.commit(
        {
            "customer_profile": upsert(
                diff.filter("differs").select(*new_profile.columns, DELETED_COLUMN),
                ["email"],
            ),
            "profile_changes": replace(
                diff.select("email", "change_kind", "previous_segment", *report_cols)
            ),
        },
        profile_is_stale=False,
        rules=repr(rules),
    )


def _build_trimmed_profile(
    cleaned: DataFrame, histogram: DataFrame, rules: CustomerRules
) -> DataFrame:
    threshold = compute_outlier_threshold(histogram, rules, copies="copies")
    sampled = get_sampled_purchases(trim_outliers(histogram, limit=threshold))
    return customer_profile(trim_outliers(cleaned, limit=threshold), rules, sampled)


def _ingest_export_files(store: TableStore, lines: DataFrame) -> None:
    file_key = [name for name in ("file_name", "file_id") if name in lines.columns]
    if "loaded_files" in store:
        lines = lookup_join(
            lines, store.read("loaded_files").select(*file_key), file_key, "left_anti"
        )
        if lines.isEmpty():
            return
    parsed = parse_export_lines(lines)
    store.commit(
        {
            "later_purchases": append(loaded_purchases(parsed)),
            "quarantine": append(get_rejected_lines(parsed)),
            "loaded_files": append(
                lines.groupBy(*file_key).agg(count("*").alias("lines"))
            ),
        },
        profile_is_stale=True,
    )


def _compare_profiles(stored_profile: DataFrame, new_profile: DataFrame) -> DataFrame:
    stored_values = struct("rfm_segment", "digest")
    old_segment = col("stored.rfm_segment")
    new_segment = col("rfm_segment")
    change_kind = (
        when(old_segment.isNull(), "inserted")
        .when(new_segment.isNull(), "deleted")
        .when(old_segment != new_segment, "moved")
        .otherwise("kept")
    )
    return merge_join(
        new_profile,
        stored_profile.select("email", stored_values.alias("stored")),
        "email",
        "full",
    ).select(
        *new_profile.columns,
        change_kind.alias("change_kind"),
        old_segment.alias("previous_segment"),
        new_segment.isNull().alias(DELETED_COLUMN),
        (~col("digest").eqNullSafe(col("stored.digest"))).alias("differs"),
    )
