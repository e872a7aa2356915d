"""Reports on raw shop data that run against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.config import DEFAULT_PERIOD, ReportingPeriod
from tillwise.session import materialize
from tillwise.shop import extracts, history, lines
from tillwise.shop.catalog import product_catalog
from tillwise.sources.tables import read_table, repartition_small_scan


def read_landed_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table of landed API responses from ``data_dir``."""
    return repartition_small_scan(read_table(spark, data_dir, table), "page_id")


def read_pages(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the landed order and product responses from ``data_dir``."""
    return read_landed_table(spark, data_dir, "order_pages"), read_landed_table(
        spark, data_dir, "product_pages"
    )


def order_lines_unfiltered(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Flatten the period's orders into lines, including older products, unknown SKUs and orders without lines."""
    order_pages, product_pages = read_pages(spark, data_dir)
    catalog_lookup = lines.prepare_catalog_lookup(
        product_catalog(product_pages, period.as_of)
    )
    return lines.order_lines_unfiltered(order_pages, catalog_lookup, period).select(
        "page_id",
        "edge_pos",
        "order_id",
        "created_at",
        "cancelled_at",
        "customer_email",
        "discount_pos",
        "discount_code",
        "discount_amount",
        "discount_currency_code",
        "discount_percentage",
        "line_pos",
        "sku",
        "title",
        "quantity",
        "total_quantity",
        "line_item_amount",
        "line_item_currency_code",
        "in_catalog",
        "product_title",
        "product_type",
        "product_cost_amount",
    )


def duplicate_skus(
    spark: SparkSession, data_dir: str, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Report duplicate catalog SKUs and the order lines affected by the resulting join fan-out."""
    order_pages, product_pages = read_pages(spark, data_dir)
    return lines.find_duplicate_skus(
        order_pages, product_catalog(product_pages, period.as_of), period
    )


def page_chain_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pagination gaps: landed pages that report a next page that is missing."""
    return extracts.find_pagination_gaps(
        materialize(extracts.page_validation(*read_pages(spark, data_dir)))
    )


def incomplete_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find extracts that are missing their first page or have a pagination gap."""
    return extracts.incomplete_extracts(
        materialize(extracts.page_validation(*read_pages(spark, data_dir)))
    )


def get_extract_resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each extract's completion status and the cursor to resume fetching from."""
    return extracts.find_resume_points(
        extracts.page_validation(*read_pages(spark, data_dir))
    )


def check_child_list_truncation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the discount, line item and variant lists, flagging those that request limits may have truncated."""
    return extracts.check_child_list_limits(*read_pages(spark, data_dir))


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which each variant was out of stock."""
    return history.stockout_spells(read_table(spark, data_dir, "product_docs"))
