"""Jobs that transform landed API responses into tables for the reporting layer."""

import logging
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when, xxhash64

from tillwise.config import DEFAULT_PERIOD, ReportingPeriod
from tillwise.dashboard.launches import launch_overview
from tillwise.dashboard.sales import (
    find_ambiguous_variants,
    line_net_revenue,
    new_product_sales,
    new_variants,
)
from tillwise.functions.dates import month_label
from tillwise.functions.numbers import sum_quantities, sum_money
from tillwise.session import materialize, run_concurrently
from tillwise.shop.catalog import (
    get_latest_landed_products,
    decimal_comma_price_list,
    product_catalog,
)
from tillwise.shop.extracts import incomplete_extracts, page_validation, validate_pages
from tillwise.shop.lines import ORDER_LINE_COLUMNS, prepare_catalog_lookup, order_lines
from tillwise.shop.orders import (
    get_latest_landed_orders,
    flatten_order_header,
    parse_landed_orders,
)
from tillwise.sources.pages import (
    OUTCOME_OK,
    ORDERS,
    PRODUCTS,
    decode_and_materialize_pages,
    get_rejected_pages,
)
from tillwise.sources.store import Change, TableStore, replace

log = logging.getLogger(__name__)


def write_page_validation(
    store: TableStore, order_pages: DataFrame, product_pages: DataFrame
) -> None:
    """Overwrite ``page_validation`` with each response's outcome and ``quarantine`` with the rejected responses."""
    validated = materialize(page_validation(order_pages, product_pages))
    rejected = validated.filter(col("outcome") != OUTCOME_OK)
    store.commit(
        {"page_validation": replace(validated), "quarantine": replace(rejected)}
    )


def write_product_catalog(
    store: TableStore, pages: DataFrame, as_of: date = DEFAULT_PERIOD.as_of
) -> None:
    """Run the product job: overwrite ``product_catalog``, and ``quarantine`` with the rejected responses."""
    pages = decode_and_materialize_pages(pages, PRODUCTS)
    catalog = product_catalog(pages, as_of)
    rejected = get_rejected_pages(pages, PRODUCTS)
    store.commit({"product_catalog": replace(catalog), "quarantine": replace(rejected)})


def write_price_list(
    store: TableStore, pages: DataFrame, as_of: date = DEFAULT_PERIOD.as_of
) -> None:
    """Overwrite ``price_list`` as semicolon-delimited CSV with a header and decimal commas."""
    store.commit(
        {
            "price_list": replace(
                decimal_comma_price_list(pages, as_of), file_format="csv", sep=";"
            )
        }
    )


def write_orders(store: TableStore, pages: DataFrame) -> None:
    """Overwrite ``orders`` with one row per order node and ``quarantine`` with the rejected responses."""
    pages = decode_and_materialize_pages(pages, ORDERS)
    headers = flatten_order_header(parse_landed_orders(pages))
    store.commit(
        {
            "orders": replace(headers),
            "quarantine": replace(get_rejected_pages(pages, ORDERS)),
        }
    )


def write_order_lines(
    store: TableStore,
    order_pages: DataFrame,
    product_pages: DataFrame,
    period: ReportingPeriod = DEFAULT_PERIOD,
) -> None:
    """Run the order job: overwrite ``order_lines``, and ``quarantine`` with rejected order and product responses."""

    def prepare_products() -> tuple[DataFrame, DataFrame]:
        decoded = decode_and_materialize_pages(product_pages, PRODUCTS)
        return decoded, prepare_catalog_lookup(product_catalog(decoded, period.as_of))

    actions = [
        lambda: decode_and_materialize_pages(order_pages, ORDERS),
        prepare_products,
    ]
    decoded_orders, (decoded_products, catalog_lookup) = run_concurrently(
        [order_pages, product_pages], actions
    )
    lines = order_lines(decoded_orders, catalog_lookup, period)
    rejected = page_validation(decoded_orders, decoded_products).filter(
        col("outcome") != OUTCOME_OK
    )
    store.commit(
        {
            "order_lines": replace(lines.select(*ORDER_LINE_COLUMNS)),
            "quarantine": replace(rejected),
        }
    )


def write_model_tables(
    store: TableStore,
    order_pages: DataFrame,
    product_pages: DataFrame,
    period: ReportingPeriod = DEFAULT_PERIOD,
) -> None:
    """Overwrite ``product_catalog`` and ``order_lines`` (partitioned by order month) in a single commit.

    Both tables are read back first, and nothing is published unless their schemas and row counts match the write.
    """
    catalog = materialize(product_catalog(product_pages, period.as_of))
    lines = order_lines(order_pages, prepare_catalog_lookup(catalog), period)
    monthly = lines.select(
        *ORDER_LINE_COLUMNS, month_label(col("created_at")).alias("order_month")
    )
    changes = {
        "product_catalog": replace(catalog),
        "order_lines": replace(monthly, partition_by=["order_month"]),
    }
    store.commit(changes, verify=True)


def summarize_model_tables(store: TableStore) -> DataFrame:
    """Return control totals for the published tables: one row for the catalog and one per month of order lines."""

    def compute_totals(
        table: str, group_cols: list[str], quantity_col: str, amount_col: str
    ) -> DataFrame:
        return (
            store.read(table)
            .groupBy(*group_cols)
            .agg(
                count("*").alias("row_count"),
                count_distinct("sku").alias("sku_count"),
                when(count("*") == 0, 0)
                .otherwise(sum_quantities(quantity_col))
                .alias("quantity_sum"),
                sum_money(amount_col).alias("amount_sum"),
            )
            .select(lit(table).alias("table_name"), "*")
        )

    catalog = compute_totals(
        "product_catalog", [], "inventory_quantity", "price"
    ).withColumn("order_month", lit("all"))
    return compute_totals(
        "order_lines", ["order_month"], "total_quantity", "line_item_amount"
    ).unionByName(catalog)


def refresh_dashboard(
    store: TableStore,
    order_pages: DataFrame,
    product_pages: DataFrame,
    period: ReportingPeriod = DEFAULT_PERIOD,
) -> None:
    """Run the dashboard job: process products, then orders, then write the metrics for each launch to ``figures``.

    Also overwrites ``quarantine`` with the rejected responses, and the ``incomplete_extracts`` and ``ambiguous_skus``
    reports. Each step is committed separately. An interrupted run resumes after its last completed step, unless the
    period or a completed step's input pages have changed. Once a run completes, the next call starts from scratch.
    """
    inputs = {"product_pages": product_pages, "order_pages": order_pages}
    inputs = {
        table: pages.withColumn("digest", xxhash64(*pages.columns))
        for table, pages in inputs.items()
    }

    def products() -> dict[str, Change]:
        decoded = decode_and_materialize_pages(inputs["product_pages"], PRODUCTS)
        variants = new_variants(get_latest_landed_products(decoded), period.as_of)
        return {
            "new_variants": replace(variants),
            "product_pages": replace(validate_pages(decoded, PRODUCTS)),
        }

    def orders() -> dict[str, Change]:
        decoded = decode_and_materialize_pages(inputs["order_pages"], ORDERS)
        lines = line_net_revenue(get_latest_landed_orders(decoded), period)
        return {
            "sold_lines": replace(lines),
            "order_pages": replace(validate_pages(decoded, ORDERS)),
        }

    def figures() -> dict[str, Change]:
        variants = store.read("new_variants")
        validated = (
            store.read("order_pages")
            .unionByName(store.read("product_pages"))
            .drop("digest")
        )
        return {
            "figures": replace(
                launch_overview(
                    new_product_sales(store.read("sold_lines"), variants), variants
                )
            ),
            "ambiguous_skus": replace(find_ambiguous_variants(variants)),
            "incomplete_extracts": replace(incomplete_extracts(validated)),
            "quarantine": replace(validated.filter(col("outcome") != OUTCOME_OK)),
        }

    steps = [products, orders, figures]
    start_step = (
        store.progress["finished_steps"] % len(steps)
        if store.progress.get("settings") == repr(period)
        else 0
    )
    for index, table in enumerate(inputs):
        if index < start_step and _checksum(store.read(table)) != _checksum(
            inputs[table]
        ):
            start_step = index
    if start_step:
        log.info(
            "resuming under %s after the step %s",
            store.root,
            steps[start_step - 1].__name__,
        )
    for index in range(start_step, len(steps)):
        store.commit(steps[index](), finished_steps=index + 1, settings=repr(period))


def _checksum(pages: DataFrame) -> Row:
    return pages.agg(count("*"), F.sum(col("digest").cast("decimal(20,0)"))).first()
