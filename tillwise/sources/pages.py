"""Read landed responses from the shop's paginated API and extract their orders and products."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    from_json,
    get,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from tillwise.functions.dates import parse_iso_timestamp
from tillwise.functions.json import parse_object
from tillwise.functions.numbers import parse_number, to_int64
from tillwise.operators.nested import with_column_no_pushdown, explode_children
from tillwise.session import built_once, materialize
from tillwise.sources import schemas
from tillwise.sources.tables import (
    scan_parquet,
    scan_text_lines,
    repartition_small_scan,
)

ORDERS, PRODUCTS = "orders", "products"
NODE_SCHEMAS = {ORDERS: schemas.ORDER_NODE, PRODUCTS: schemas.PRODUCT_NODE}
PAGE_STATUS_COLUMNS = (
    "outcome",
    "node_count",
    "has_next_page",
    "end_cursor",
    "error_message",
)
OUTCOME_OK = "ok"

# Sort key for nodes with the same id: the highest value is the most recently fetched version.
NODE_VERSION_COLUMNS = ("fetched_at", "page_id", "edge_pos")


def scan_pages(
    spark: SparkSession, paths: str | Sequence[str], file_format: str = "parquet"
) -> DataFrame:
    """Read landed responses from one or more Parquet tables or, for ``jsonl``, directories of JSON Lines files.

    Each JSON line is one response and may include ``extract_id``, ``request_cursor`` and ``fetched_at`` alongside
    ``data``. By default, each file is treated as one extract and its modification time is used as the fetch time.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    if file_format == "parquet":
        return union_pages(
            *(
                repartition_small_scan(
                    scan_parquet(spark, path, schemas.PAGES), "page_id"
                )
                for path in paths
            )
        )
    if file_format != "jsonl":
        raise ValueError(f"pages are read from parquet or jsonl, not {file_format}")
    landing_metadata = from_json(
        "raw_text", "extract_id string, request_cursor string, fetched_at string"
    )
    extract_key = coalesce("landing.extract_id", "file_path")
    return with_column_no_pushdown(
        scan_text_lines(spark, paths), "landing", landing_metadata
    ).select(
        col("line_id").alias("page_id"),
        coalesce(extract_key.try_cast("long"), xxhash64(extract_key)).alias(
            "extract_id"
        ),
        "landing.request_cursor",
        coalesce(parse_iso_timestamp(col("landing.fetched_at")), "modified_at").alias(
            "fetched_at"
        ),
        col("raw_text").alias("response"),
    )


def union_pages(pages: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames of landed pages by column name, keeping duplicates."""
    for other in others:
        pages = pages.unionByName(other)
    return pages


def decode_pages(
    pages: DataFrame, entity: str, fields: Sequence[str] | None = None
) -> DataFrame:
    """Add ``PAGE_STATUS_COLUMNS`` and the typed ``edges`` to each response; ``fields`` limits the node fields parsed.

    A response is ``ok`` if it has an edges array, even an empty one. Otherwise it is ``empty``, ``malformed`` (not a
    single complete JSON object), ``api_error`` or ``no_data``. Already decoded pages are returned unchanged.
    """
    if "edges" in pages.columns:
        return pages
    connection = col("body.data")[entity]
    is_ok = connection["edges"].isNotNull()
    outcome = (
        when(coalesce("response", lit("")) == "", "empty")
        .when(col("body").isNull(), "malformed")
        .when(is_ok, OUTCOME_OK)
        .when(array_size("body.errors") > 0, "api_error")
        .otherwise("no_data")
    )
    return with_column_no_pushdown(
        pages,
        "body",
        _parse_response_body(entity, tuple(fields or NODE_SCHEMAS[entity].names)),
    ).select(
        *pages.columns,
        outcome.alias("outcome"),
        array_size(connection["edges"]).alias("node_count"),
        when(is_ok, connection["pageInfo"]["hasNextPage"]).alias("has_next_page"),
        when(is_ok, connection["pageInfo"]["endCursor"]).alias("end_cursor"),
        get("body.errors", 0)["message"].alias("error_message"),
        connection["edges"].alias("edges"),
    )


def decode_and_materialize_pages(pages: DataFrame, entity: str) -> DataFrame:
    """Decode and materialize pages for a job with multiple outputs. Only rejected pages keep their raw response.

    Any function that takes landed pages also accepts the result, and skips parsing the JSON again.
    """
    return materialize(
        decode_pages(pages, entity).withColumn("response", get_rejected_response())
    )


def classify_pages(pages: DataFrame, entity: str) -> DataFrame:
    """Add ``PAGE_STATUS_COLUMNS`` to the pages without fully decoding their nodes."""
    return decode_pages(pages, entity, ["id"]).drop("edges")


def get_rejected_response() -> Column:
    """Return the raw response of a classified page, or null if its outcome is ``ok``."""
    return when(col("outcome") != OUTCOME_OK, col("response"))


def get_rejected_pages(pages: DataFrame, entity: str) -> DataFrame:
    """Return the raw responses that cannot be loaded, with their ``outcome`` and ``error_message``."""
    return (
        classify_pages(pages, entity)
        .filter(col("outcome") != OUTCOME_OK)
        .drop("node_count", "has_next_page", "end_cursor")
    )


def explode_page_nodes(
    pages: DataFrame, entity: str, fields: Sequence[str] | None = None
) -> DataFrame:
    """Explode every valid response, including final pages, into one ``node`` per edge with its ``edge_pos``.

    A value of the wrong type becomes null without affecting other fields. ``fields`` limits the node fields parsed.
    """
    page_edges = decode_pages(pages, entity, fields).select(
        "page_id", "fetched_at", "edges"
    )
    return explode_children(page_edges, "edges", "edge_pos", "edge").select(
        *NODE_VERSION_COLUMNS, "edge.node"
    )


def extract_order_documents(pages: DataFrame) -> DataFrame:
    """Extract all order nodes in the order feed's structure, except that line item quantities remain strings."""

    def build_discount(node: Column) -> Column:
        return struct(node["code"].alias("code"), *split_discount_value(node["value"]))

    def build_line_item(node: Column) -> Column:
        price = _cast_to_feed_money(node["originalUnitPriceSet"]["shopMoney"]).alias(
            "unit_price"
        )
        return struct(
            *(node[name].alias(name) for name in ("sku", "title", "quantity")), price
        )

    return explode_page_nodes(pages, ORDERS).select(
        *NODE_VERSION_COLUMNS,
        col("node.id").alias("order_id"),
        col("node.name").alias("order_name"),
        col("node.createdAt").alias("created_at"),
        col("node.cancelledAt").alias("cancelled_at"),
        "node.tags",
        _cast_to_feed_money(col("node.totalPriceSet.shopMoney")).alias("total_price"),
        col("node.customer").alias("buyer"),
        transform("node.discountApplications.edges.node", build_discount).alias(
            "discounts"
        ),
        transform("node.lineItems.edges.node", build_line_item).alias("line_items"),
    )


def extract_product_documents(pages: DataFrame) -> DataFrame:
    """Extract all product nodes in the product feed's structure."""

    def build_variant(node: Column) -> Column:
        return struct(
            node["id"].alias("variant_id"),
            *(node[name].alias(name) for name in ("title", "sku", "barcode", "price")),
            node["compareAtPrice"].alias("compare_at_price"),
            to_int64(parse_number(node["inventoryQuantity"])).alias(
                "inventory_quantity"
            ),
            get_variant_unit_cost(node).alias("unit_cost"),
        )

    return explode_page_nodes(pages, PRODUCTS).select(
        *NODE_VERSION_COLUMNS,
        col("node.id").alias("product_id"),
        "node.title",
        col("node.status").alias("product_status"),
        col("node.productType").alias("product_type"),
        "node.vendor",
        "node.tags",
        col("node.createdAt").alias("created_at"),
        col("node.updatedAt").alias("updated_at"),
        col("node.publishedAt").alias("published_at"),
        transform("node.variants.edges.node", build_variant).alias("variants"),
    )


def split_discount_value(value: Column) -> list[Column]:
    """Split a discount value into amount, currency and percentage columns. Those that do not apply are null."""
    field_mapping = {
        "amount": "amount",
        "currencyCode": "currency_code",
        "percentage": "percentage",
    }
    return [value[source].alias(target) for source, target in field_mapping.items()]


def get_variant_unit_cost(variant: Column) -> Column:
    """Return a variant node's unit cost. Amount and currency are both null if the shop has no cost recorded."""
    return _cast_to_feed_money(variant["inventoryItem"]["unitCost"])


def _cast_to_feed_money(money: Column) -> Column:
    return money.cast(schemas.FEED_MONEY.simpleString())


@built_once
def _parse_response_body(entity: str, fields: tuple[str, ...]) -> Column:
    node_schema = schemas.build_struct_type(
        **{name: NODE_SCHEMAS[entity][name].dataType for name in fields}
    )
    connection_schema = schemas.build_struct_type(
        edges=schemas.build_edges_type(node_schema), pageInfo=schemas.PAGE_INFO
    )
    body_schema = schemas.build_struct_type(
        data=schemas.build_struct_type(**{entity: connection_schema}),
        errors=schemas.API_ERRORS,
    )
    return parse_object(col("response"), body_schema)
