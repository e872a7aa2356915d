"""Streaming order metrics, updated incrementally as edits and cancellations arrive."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    create_map,
    explode_outer,
    lit,
    struct,
    to_date,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tillwise.config import DEFAULT_PERIOD, LAUNCH_WINDOW_DAYS, ReportingPeriod
from tillwise.dashboard.measures import in_launch_window
from tillwise.dashboard.sales import (
    line_net_revenue,
    join_variants,
    new_variants,
    filter_unambiguous_variants,
)
from tillwise.functions.dates import month_label
from tillwise.functions.numbers import MONEY_TOTAL_TYPE
from tillwise.operators.joins import broadcast_if_small, merge_join
from tillwise.operators.top import latest_per_key
from tillwise.plans.feeds import filter_newer_versions
from tillwise.session import materialize
from tillwise.shop.catalog import get_latest_products, product_catalog
from tillwise.shop.lines import prepare_catalog_lookup, order_lines
from tillwise.shop.orders import current_orders, filter_orders_since
from tillwise.sources.pages import (
    ORDERS,
    decode_and_materialize_pages,
    get_rejected_pages,
)
from tillwise.sources.schemas import FEED_VERSION_COLUMNS
from tillwise.sources.store import (
    DELETED_COLUMN,
    Change,
    TableStore,
    append,
    replace,
    upsert,
)
from tillwise.streaming.sink import build_batch_commit_writer

# Store net revenue as a decimal so that retracting a line subtracts exactly the amount that was added.
RUNNING_REVENUE_TYPE = "decimal(38,12)"


@dataclass(frozen=True)
class IncrementalOrderTotals:
    """Running order totals in ``table``, maintained by adding new order versions and retracting superseded ones.

    ``contributions`` receives the ``order_columns`` of each changed order, with a ``sign`` of 1 for the new version and
    -1 for the previous one. It must return ``sign``, the ``key`` columns and any amount columns to sum. A group is
    deleted when its row count, stored in the column named by ``count``, drops to 0.
    """

    table: str
    key: Sequence[str]
    count: str
    order_columns: Sequence[str]
    contributions: Callable[[DataFrame], DataFrame]

    def changes(self, store: TableStore, documents: DataFrame) -> dict[str, Change]:
        """Return the order and total upserts for a micro-batch, using only the stored rows it affects."""
        latest_orders = current_orders(documents).select(
            "order_id", *FEED_VERSION_COLUMNS, *self.order_columns
        )
        changed_orders = materialize(
            filter_newer_versions(
                store, "orders", latest_orders, documents.select("order_id")
            )
        )
        versions_by_sign = create_map(
            lit(1), struct(*latest_orders.columns), lit(-1), "previous"
        )
        signed_versions = changed_orders.select(
            explode_outer(versions_by_sign).alias("sign", "state")
        )
        contributions_df = self.contributions(
            signed_versions.filter(col("state").isNotNull()).select("sign", "state.*")
        )

        amount_columns = [
            name for name in contributions_df.columns if name not in ("sign", *self.key)
        ]
        deltas = contributions_df.selectExpr(
            *self.key,
            "true AS is_changed",
            f"bigint(sign) AS {self.count}",
            *(
                f"coalesce(if(sign > 0, {name}, -{name}), 0) AS {name}"
                for name in amount_columns
            ),
        )

        def sum_by_key(df: DataFrame) -> DataFrame:
            sum_exprs = (
                F.sum(name).alias(name) for name in (self.count, *amount_columns)
            )
            return df.groupBy(*self.key).agg(
                *sum_exprs, bool_or("is_changed").alias("is_changed")
            )

        totals = sum_by_key(deltas)
        if self.table in store:
            batch_totals = materialize(totals)
            stored_totals = store.read(
                self.table, matching=batch_totals.select(self.key[0])
            )
            totals = sum_by_key(
                batch_totals.unionByName(stored_totals, allowMissingColumns=True)
            )
        totals = totals.filter("is_changed").drop("is_changed")
        return {
            "orders": upsert(changed_orders.drop("previous"), ["order_id"]),
            self.table: upsert(
                totals.withColumn(DELETED_COLUMN, col(self.count) == 0), self.key
            ),
        }


def append_order_lines(
    store: TableStore,
    pages: DataFrame,
    product_pages: DataFrame,
    period: ReportingPeriod = DEFAULT_PERIOD,
) -> DataStreamWriter:
    """Flatten incoming order responses and append the lines to ``order_lines``, partitioned by order month.

    The catalog is read from ``product_pages`` once at startup. Invalid responses are written to ``quarantine``, and
    redelivered pages are deduplicated against ``seen_pages``.
    """
    sku_lookup = prepare_catalog_lookup(product_catalog(product_pages, period.as_of))

    def build_changes(batch_df: DataFrame) -> dict[str, Change]:
        new_pages = latest_per_key(batch_df, ["page_id"], ["fetched_at"])
        if "seen_pages" in store:
            new_pages = merge_join(
                new_pages,
                store.read("seen_pages", batch_df.select("page_id")),
                "page_id",
                "left_anti",
            )
        new_pages = decode_and_materialize_pages(new_pages, ORDERS)
        lines = order_lines(new_pages, sku_lookup, period).withColumn(
            "order_month", month_label(col("created_at"))
        )
        return {
            "order_lines": append(lines, partition_by=["order_month"]),
            "quarantine": append(get_rejected_pages(new_pages, ORDERS)),
            "seen_pages": append(new_pages.select("page_id"), found_by="page_id"),
        }

    return build_batch_commit_writer(
        pages, store, build_changes, settings=(period.start, period.as_of.year)
    )


def track_daily_orders(
    store: TableStore, documents: DataFrame, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataStreamWriter:
    """Maintain order counts, cancellations and turnover per day and currency in ``daily_orders``."""

    def compute_contributions(orders: DataFrame) -> DataFrame:
        is_cancelled = col("cancelled_at").isNotNull()
        total_amount = col("total_amount").cast(MONEY_TOTAL_TYPE)
        return filter_orders_since(orders, period.start).select(
            "sign",
            to_date("created_at").alias("order_date"),
            "currency",
            is_cancelled.cast("long").alias("cancelled_orders"),
            when(~is_cancelled, total_amount).alias("turnover"),
            when(is_cancelled, total_amount).alias("cancelled_amount"),
        )

    order_columns = ["created_at", "cancelled_at", "total_amount", "currency"]
    totals = IncrementalOrderTotals(
        "daily_orders",
        ["order_date", "currency"],
        "order_count",
        order_columns,
        compute_contributions,
    )
    return build_batch_commit_writer(
        documents, store, partial(totals.changes, store), settings=period.start
    )


def track_launch_performance(
    store: TableStore,
    documents: DataFrame,
    product_feed: DataFrame,
    period: ReportingPeriod = DEFAULT_PERIOD,
    spans: Sequence[int] = LAUNCH_WINDOW_DAYS,
) -> DataStreamWriter:
    """Maintain each new product's net revenue and units sold per launch window in ``launch_figures``.

    An order must be retracted from the same product it was attributed to, so the new variants in ``product_feed`` are
    snapshotted to the store on the first run and reused after restarts.
    """
    if "variants_by_sku" not in store:
        variants = new_variants(get_latest_products(product_feed), period.as_of)
        store.commit(
            {"variants_by_sku": replace(filter_unambiguous_variants(variants))}
        )
    sku_lookup = broadcast_if_small(store.read("variants_by_sku"))

    def compute_contributions(orders: DataFrame) -> DataFrame:
        sales = join_variants(
            line_net_revenue(orders, period, keep=["sign"]), sku_lookup
        )
        amounts = {
            "net_revenue": col("net").cast(RUNNING_REVENUE_TYPE),
            "quantity": col("units").cast("decimal(38,0)"),
        }
        return sales.filter(in_launch_window(max(spans))).select(
            "sign",
            "product_id",
            "currency",
            *(
                when(in_launch_window(window_days), amount).alias(
                    f"{name}_{window_days}"
                )
                for name, amount in amounts.items()
                for window_days in spans
            ),
        )

    order_columns = ["created_at", "cancelled_at", "discounts", "line_items"]
    totals = IncrementalOrderTotals(
        "launch_figures",
        ["product_id", "currency"],
        "line_count",
        order_columns,
        compute_contributions,
    )
    settings = (period.start, period.as_of.year, *spans)
    return build_batch_commit_writer(
        documents, store, partial(totals.changes, store), settings=settings
    )


def launch_figures(
    store: TableStore, spans: Sequence[int] = LAUNCH_WINDOW_DAYS
) -> DataFrame:
    """Return the stored launch metrics, cast to the column types of the batch report."""
    return store.read("launch_figures").select(
        "product_id",
        "currency",
        *(col(f"net_revenue_{window_days}").cast("double") for window_days in spans),
        *(col(f"quantity_{window_days}").try_cast("long") for window_days in spans),
    )
