"""Product catalog with one typed row per variant, built from the change feed or from landed pages."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, transform

from tillwise.config import DEFAULT_PERIOD
from tillwise.functions.dates import in_year_of, parse_iso_timestamp
from tillwise.functions.numbers import decimal_comma_text, parse_money
from tillwise.functions.text import join_tags
from tillwise.operators.nested import with_column_no_pushdown, explode_children
from tillwise.operators.top import latest_per_key
from tillwise.session import built_once
from tillwise.sources.pages import NODE_VERSION_COLUMNS, extract_product_documents
from tillwise.sources.schemas import FEED_VERSION_COLUMNS

PRODUCT_TAG_SEPARATOR = ", "

PRODUCT_COLUMNS = (
    "product_id",
    "product_title",
    "product_status",
    "product_type",
    "vendor",
    "tags",
    "created_at",
    "updated_at",
    "published_at",
)
VARIANT_COLUMNS = (
    "variant_id",
    "variant_title",
    "sku",
    "barcode",
    "price",
    "compare_at_price",
    "cost_amount",
    "cost_currency",
    "inventory_quantity",
)


def parse_products(documents: DataFrame) -> DataFrame:
    """Parse timestamps and monetary amounts, keeping one row per product document. Other columns pass through."""
    published_at, other_columns = _parsed_columns()
    parsed = with_column_no_pushdown(
        documents, "published_at", published_at
    ).withColumns(other_columns)
    return parsed.withColumnRenamed("title", "product_title")


def get_latest_products(feed: DataFrame) -> DataFrame:
    """Return the latest version of each product in the feed, parsed. Variants absent from that version are dropped."""
    return parse_products(latest_per_key(feed, ["product_id"], FEED_VERSION_COLUMNS))


def get_latest_landed_products(pages: DataFrame) -> DataFrame:
    """Return the most recently fetched node of each product in the landed pages, parsed."""
    products_with_id = extract_product_documents(pages).filter(
        col("product_id").isNotNull()
    )
    return parse_products(
        latest_per_key(products_with_id, ["product_id"], NODE_VERSION_COLUMNS)
    )


def filter_published_in_year(products: DataFrame, as_of: date) -> DataFrame:
    """Keep the products or variants published in the calendar year of ``as_of``, regardless of status."""
    return products.filter(in_year_of(col("published_at"), as_of))


def explode_variants(products: DataFrame) -> DataFrame:
    """Return one row per variant with the catalog columns and ``variant_pos``. Drops products without variants."""
    with_joined_tags = products.withColumn(
        "tags", join_tags(col("tags"), PRODUCT_TAG_SEPARATOR)
    )
    exploded = explode_children(with_joined_tags, "variants", "variant_pos", "variant")
    return exploded.select(*PRODUCT_COLUMNS, "variant.*", "variant_pos")


def product_catalog(pages: DataFrame, as_of: date = DEFAULT_PERIOD.as_of) -> DataFrame:
    """Return the landed variants published in the year of ``as_of``. Duplicates are kept, so there is no shuffle."""
    return explode_variants(
        filter_published_in_year(
            parse_products(extract_product_documents(pages)), as_of
        )
    ).drop("variant_pos")


def decimal_comma_price_list(
    pages: DataFrame, as_of: date = DEFAULT_PERIOD.as_of
) -> DataFrame:
    """Return the catalog rows with amounts as the unrounded source strings, formatted with a decimal comma."""
    products = with_column_no_pushdown(
        extract_product_documents(pages),
        "published_at",
        parse_iso_timestamp(col("published_at")),
    )
    return explode_children(
        filter_published_in_year(products, as_of), "variants", "variant_pos", "variant"
    ).select(
        "product_id",
        col("title").alias("product_title"),
        "variant.variant_id",
        col("variant.title").alias("variant_title"),
        "variant.sku",
        decimal_comma_text(col("variant.price")).alias("price"),
        decimal_comma_text(col("variant.compare_at_price")).alias("compare_at_price"),
        decimal_comma_text(col("variant.unit_cost.amount")).alias("cost_amount"),
        col("variant.unit_cost.currency_code").alias("cost_currency"),
    )


@built_once
def _parsed_columns() -> tuple[Column, dict[str, Column]]:
    def parse_variant(raw: Column) -> Column:
        parsed = {
            "variant_title": raw["title"],
            "price": parse_money(raw["price"]),
            "compare_at_price": parse_money(raw["compare_at_price"]),
            "cost_amount": parse_money(raw["unit_cost"]["amount"]),
            "cost_currency": raw["unit_cost"]["currency_code"],
        }
        return struct(
            *(
                (parsed[name] if name in parsed else raw[name]).alias(name)
                for name in VARIANT_COLUMNS
            )
        )

    return parse_iso_timestamp(col("published_at")), {
        "created_at": parse_iso_timestamp(col("created_at")),
        "updated_at": parse_iso_timestamp(col("updated_at")),
        "variants": transform("variants", parse_variant),
    }
