"""Jobs that incrementally update stored tables from the order and product feeds, one batch at a time.

Documents are versioned, so batches can be split arbitrarily, arrive out of order and be replayed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from tillwise.config import DEFAULT_PERIOD, ReportingPeriod
from tillwise.dashboard.sales import (
    find_ambiguous_variants,
    line_net_revenue,
    new_product_sales,
    new_variants,
)
from tillwise.functions.dates import month_label
from tillwise.operators.joins import merge_join
from tillwise.session import materialize
from tillwise.shop.catalog import get_latest_products, explode_variants
from tillwise.shop.history import (
    HISTORY_KEY,
    TRACKED_COLUMNS,
    deduplicate_fetches,
    variant_history,
    extract_variant_snapshots,
)
from tillwise.shop.orders import current_orders
from tillwise.sources.schemas import FEED_VERSION_COLUMNS
from tillwise.sources.store import DELETED_COLUMN, TableStore, append, replace, upsert


def filter_newer_versions(
    store: TableStore, table: str, incoming: DataFrame, batch_ids: DataFrame
) -> DataFrame:
    """Return the rows of ``incoming`` (one per id in ``batch_ids``) that are newer than those stored in ``table``.

    Adds ``previous``, a struct of the stored row being replaced, which is null for a new id.
    """
    (key_col,), row_struct = batch_ids.columns, struct(*incoming.columns)
    if table not in store:
        return incoming.withColumn("previous", when(lit(False), row_struct))
    stored = store.read(table, matching=batch_ids).select(
        key_col, row_struct.alias("previous")
    )
    is_newer = struct(*FEED_VERSION_COLUMNS) > struct(
        *(f"previous.{name}" for name in FEED_VERSION_COLUMNS)
    )
    joined = merge_join(incoming, stored, key_col, "left").select(
        *incoming.columns, "previous"
    )
    return joined.filter(col("previous").isNull() | is_newer)


def merge_orders(store: TableStore, documents: DataFrame) -> None:
    """Upsert new and changed orders into ``orders``, including their tags, discounts and line items."""
    changed = filter_newer_versions(
        store, "orders", current_orders(documents), documents.select("order_id")
    )
    store.commit({"orders": upsert(changed.drop("previous"), ["order_id"])})


def merge_products(store: TableStore, documents: DataFrame) -> None:
    """Insert, update and delete variants by upserting each changed product into ``products`` with its full variant list.

    A product without variants keeps its row as a tombstone, so a late-arriving older document cannot restore them.
    """
    changed = filter_newer_versions(
        store,
        "products",
        get_latest_products(documents),
        documents.select("product_id"),
    )
    store.commit({"products": upsert(changed.drop("previous"), ["product_id"])})


def stored_variants(store: TableStore) -> DataFrame:
    """Read the catalog maintained by ``merge_products``, one row per current variant."""
    return explode_variants(store.read("products"))


def merge_variant_history(store: TableStore, documents: DataFrame) -> None:
    """Merge a batch of product documents into ``variant_history``.

    A late-arriving document can split a validity period, and only the adjacent documents determine where the second
    part starts. Snapshots of the tracked values are therefore kept in ``listings``. The history of each product in the
    batch is rebuilt from them, and only the changed periods are written.
    """
    incoming = extract_variant_snapshots(documents)
    if "listings" not in store:
        history = variant_history(incoming)
        listings_change = append(deduplicate_fetches(incoming), found_by="product_id")
        store.commit(
            {
                "listings": listings_change,
                "variant_history": upsert(history, HISTORY_KEY),
            }
        )
        return

    product_ids = documents.select("product_id")
    stored_snapshots = store.read("listings", matching=product_ids)
    rebuilt_history = variant_history(stored_snapshots.unionByName(incoming))
    values = struct("valid_to", *TRACKED_COLUMNS)
    stored_history = store.read("variant_history", matching=product_ids).select(
        *HISTORY_KEY, values.alias("stored")
    )
    changed_periods = (
        merge_join(
            rebuilt_history.withColumn("rebuilt", values),
            stored_history,
            HISTORY_KEY,
            "full",
        )
        .filter(~col("rebuilt").eqNullSafe(col("stored")))
        .select(*rebuilt_history.columns, col("rebuilt").isNull().alias(DELETED_COLUMN))
    )
    new_snapshots = merge_join(
        deduplicate_fetches(incoming),
        stored_snapshots,
        ["product_id", *FEED_VERSION_COLUMNS],
        "left_anti",
    )
    listings_change = append(new_snapshots, found_by="product_id")
    store.commit(
        {
            "listings": listings_change,
            "variant_history": upsert(changed_periods, HISTORY_KEY),
        }
    )


def write_sales_facts(
    store: TableStore,
    order_feed: DataFrame,
    product_feed: DataFrame,
    period: ReportingPeriod = DEFAULT_PERIOD,
) -> None:
    """Overwrite ``new_product_sales``, partitioned by order month, and the ``quarantine`` of ambiguous-SKU variants."""
    variants = materialize(
        new_variants(get_latest_products(product_feed), period.as_of)
    )
    sales = new_product_sales(
        line_net_revenue(current_orders(order_feed), period), variants
    )
    sales_with_month = sales.withColumn("order_month", month_label(col("created_at")))
    store.commit(
        {
            "new_product_sales": replace(
                sales_with_month, partition_by=["order_month"]
            ),
            "quarantine": replace(find_ambiguous_variants(variants)),
        }
    )
