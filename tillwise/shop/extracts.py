"""Validation of paginated API extracts, so that a failed or missing response is not mistaken for missing sales."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    least,
    lit,
    struct,
    when,
)

from tillwise.functions.lists import truncate_array, list_length
from tillwise.operators.chains import follow_chains
from tillwise.operators.joins import lookup_join, merge_join
from tillwise.operators.top import latest_per_key
from tillwise.session import materialize
from tillwise.sources.pages import (
    OUTCOME_OK,
    ORDERS,
    PRODUCTS,
    classify_pages,
    explode_page_nodes,
    get_rejected_response,
)

EXTRACT_KEY = ("entity", "extract_id")

# Maximum number of child records requested per order or product. Child lists are not paginated.
CHILD_LIMITS = {"discounts": 10, "line_items": 100, "variants": 100}


def validate_pages(pages: DataFrame, entity: str) -> DataFrame:
    """Return each landed response for ``entity`` with its outcome. Only rejected responses keep their body.

    The result is much smaller than the raw pages and contains everything the pagination checks need.
    """
    classified = classify_pages(pages, entity).select(lit(entity).alias("entity"), "*")
    return classified.withColumn("response", get_rejected_response())


def page_validation(order_pages: DataFrame, product_pages: DataFrame) -> DataFrame:
    """Validate the order and product responses and union the results."""
    return validate_pages(order_pages, ORDERS).unionByName(
        validate_pages(product_pages, PRODUCTS)
    )


def find_pagination_gaps(validated: DataFrame) -> DataFrame:
    """Return valid pages whose next-page cursor has no valid response, with the number of failed fetch attempts.

    ``validated`` is scanned twice, so it should be a materialized result of ``page_validation``.
    """
    next_cursors = validated.select(
        *EXTRACT_KEY, "page_id", _next_cursor().alias("missing_cursor")
    )
    request_counts = validated.groupBy(
        *EXTRACT_KEY, col("request_cursor").alias("missing_cursor")
    ).agg(
        count_if(_is_usable()).alias("answers"),
        count_if(~_is_usable()).alias("failed_attempts"),
    )
    return (
        lookup_join(
            next_cursors.filter(col("missing_cursor").isNotNull()),
            request_counts,
            [*EXTRACT_KEY, "missing_cursor"],
            "left",
        )
        .fillna(0, ["answers", "failed_attempts"])
        .filter(col("answers") == 0)
        .select("entity", "page_id", "extract_id", "missing_cursor", "failed_attempts")
    )


def incomplete_extracts(validated: DataFrame) -> DataFrame:
    """Return extracts that lack their first page or an expected next page, with a count of known ``missing_pages``."""
    gaps = (
        find_pagination_gaps(validated)
        .select(*EXTRACT_KEY, "missing_cursor")
        .distinct()
    )
    missing_first_page = (
        validated.groupBy(*EXTRACT_KEY)
        .agg(bool_or(_is_usable() & col("request_cursor").isNull()).alias("has_first"))
        .filter(~col("has_first"))
    )
    missing = gaps.select(*EXTRACT_KEY).union(missing_first_page.select(*EXTRACT_KEY))
    return missing.groupBy(*EXTRACT_KEY).agg(count("*").alias("missing_pages"))


def find_resume_points(validated: DataFrame) -> DataFrame:
    """Return whether each extract's cursor chain is complete from first page to last and, if not, where to resume."""
    pages = materialize(
        validated.select(
            *EXTRACT_KEY,
            _is_usable().alias("usable"),
            col("request_cursor").alias("node"),
            _next_cursor().alias("successor"),
            col("node_count").alias("weight"),
            col("page_id").alias("arrival"),
        )
    )
    links = latest_per_key(pages.filter("usable"), [*EXTRACT_KEY, "node"], ["arrival"])
    extracts = pages.groupBy(*EXTRACT_KEY).agg(
        count_distinct(when(col("usable"), struct("node"))).alias("landed")
    )
    pages_reached = coalesce("links", lit(0))
    return merge_join(
        extracts, follow_chains(links, EXTRACT_KEY), EXTRACT_KEY, "left"
    ).select(
        *EXTRACT_KEY,
        ((pages_reached > 0) & col("successor").isNull()).alias("complete"),
        col("successor").alias("resume_cursor"),
        pages_reached.alias("pages_reached"),
        coalesce("weight", lit(0)).alias("nodes_reached"),
        (col("landed") - pages_reached).alias("stranded_pages"),
    )


def check_child_list_limits(
    order_pages: DataFrame,
    product_pages: DataFrame,
    limits: Mapping[str, int] = CHILD_LIMITS,
) -> DataFrame:
    """Report what each child list retains under its request limit. The API may have truncated lists ``at_cap``."""

    def summarize_child_list(name: str, labels_col: str) -> Column:
        landed_count = list_length(col(labels_col))
        kept_labels = truncate_array(col(labels_col), limits[name])
        return struct(
            lit(name).alias("child_list"),
            "page_id",
            "edge_pos",
            col("node.id").alias("node_id"),
            landed_count.alias("landed"),
            least(landed_count, lit(limits[name])).alias("kept"),
            (landed_count >= limits[name]).alias("at_cap"),
            kept_labels.alias("kept_labels"),
        )

    order_lists = array(
        summarize_child_list("discounts", "node.discountApplications.edges.node.code"),
        summarize_child_list("line_items", "node.lineItems.edges.node.sku"),
    )
    product_lists = array(
        summarize_child_list("variants", "node.variants.edges.node.sku")
    )
    orders = explode_page_nodes(
        order_pages, ORDERS, ["id", "discountApplications", "lineItems"]
    )
    products = explode_page_nodes(product_pages, PRODUCTS, ["id", "variants"])
    return orders.select(inline(order_lists)).unionByName(
        products.select(inline(product_lists))
    )


def _is_usable() -> Column:
    return col("outcome") == OUTCOME_OK


def _next_cursor() -> Column:
    return when(col("has_next_page"), col("end_cursor"))
