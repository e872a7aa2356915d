"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, md5

from tests.support import max_plan_output_rows
from tillwise.customers.profile import customer_profile
from tillwise.customers.queries import read_clean_purchases
from tillwise.dashboard.sales import new_product_sales
from tillwise.operators.joins import (
    MAX_BROADCAST_BYTES_KEY,
    broadcast_if_small,
    lookup_join,
)
from tillwise.operators.quantiles import exact_quantiles
from tillwise.plans import crm, pages
from tillwise.reports import REPORTS
from tillwise.session import MAX_LISTED_KEYS
from tillwise.sources.store import upsert
from tillwise.sources.tables import read_table


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "name",
    [
        "purchases_trimmed",
        "rfm_scores",
        "revenue_concentration",
        "order_lines_unfiltered",
        "product_scorecard",
    ],
)
def test_plan_has_no_python_udf_single_partition_or_cross_join(spark, small_data, name):
    plan = get_executed_plan(REPORTS[name](spark, small_data))
    assert not re.search("Python|Pandas|SinglePartition|Cartesian|NestedLoop", plan)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, settings, small_data):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(REPORTS["cohort_retention"](spark, small_data))
    assert (
        "ReadSchema: struct<email:string,purchased_at:string,amount:decimal(19,4)>"
        in plan
    )
    assert re.search(r"PushedFilters: \[[^\]]*LessThanOrEqual\(amount", plan)


def test_lookup_of_recent_ids_skips_older_files(spark, settings, store):
    settings({"spark.sql.adaptive.enabled": "false"})
    for start_id in (0, 1000, 2000):
        store.commit(
            {
                "orders": upsert(
                    spark.range(start_id, start_id + 1000, numPartitions=1), ["id"]
                )
            }
        )
    matched_df = store.read("orders", matching=spark.range(2300, 2700))
    assert len(matched_df.collect()) == 400
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 1000


def test_lookup_of_few_scattered_keys_scans_small_fraction_of_table(
    spark, settings, store
):
    settings({"spark.sql.adaptive.enabled": "false"})
    customers = spark.range(300_000, numPartitions=2).select(
        md5(col("id").cast("string")).alias("email"), "id"
    )
    store.commit({"customers": upsert(customers, ["email"])})
    matched_df = store.read(
        "customers", matching=customers.where("id % 10000 = 0").select("email")
    )
    assert (
        len(matched_df.collect()) == 30
        and max_plan_output_rows(matched_df) < 0.11 * 300_000
    )
    for num_keys in (MAX_LISTED_KEYS, MAX_LISTED_KEYS + 1):
        assert (
            store.read(
                "customers",
                matching=customers.where(f"id < {num_keys}").select("email"),
            ).count()
            == num_keys
        )


@pytest.fixture
def counted(spark, small_data):
    """Return a factory that reads an input table and returns it with a callable reporting its number of full scans."""

    def read_with_scan_counter(table: str):
        df = read_table(spark, small_data, table)
        rows_read = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_read.add(len(batch))
                yield batch

        return (
            df.mapInArrow(count_rows, df.schema),
            lambda: rows_read.value / df.count(),
        )

    return read_with_scan_counter


@pytest.mark.parametrize(
    "job", [pages.write_order_lines, pages.write_model_tables, pages.refresh_dashboard]
)
def test_page_jobs_scan_each_table_once(store, counted, job):
    (orders, order_scan_count), (products, product_scan_count) = counted(
        "order_pages"
    ), counted("product_pages")
    job(store, orders, products)
    assert order_scan_count() == product_scan_count() == 1


def test_responses_are_parsed_in_one_plan_node(spark, small_data):
    plan_nodes = get_executed_plan(
        REPORTS["order_lines_unfiltered"](spark, small_data)
    ).splitlines()
    assert sum("from_json" in node for node in plan_nodes) == 1


def test_profile_job_scans_export_twice(store, counted):
    raw_df, scan_count = counted("purchases")
    crm.write_customer_profile(store, raw_df)
    assert scan_count() == 2


def test_quantiles_reuse_value_count_exchange(spark, settings, small_data):
    settings({"spark.sql.adaptive.enabled": "false"})
    plan = get_executed_plan(
        exact_quantiles(read_table(spark, small_data, "purchases"), "amount", [0.5])
    )
    assert re.search(r"ReusedExchange .*hashpartitioning\(_band", plan)


def test_fully_aggregated_sequences_are_not_shuffled(spark, small_data):
    plan = get_executed_plan(customer_profile(read_clean_purchases(spark, small_data)))
    *_, chunk_shuffle = re.finditer("Exchange", plan)
    assert (
        plan.count("Exchange") == 3
        and plan.index("[collect_list") < chunk_shuffle.start()
    )


@pytest.mark.parametrize(
    ("name", "unread"),
    [("approx_bestsellers", "quantity|title"), ("line_net_revenue", "title")],
)
def test_unused_line_item_fields_are_pruned(spark, settings, small_data, name, unread):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    (read_schema,) = re.findall(
        "ReadSchema: .*", get_executed_plan(REPORTS[name](spark, small_data))
    )
    assert "sku" in read_schema and not re.search(unread, read_schema)


@pytest.mark.parametrize("name", ["line_net_revenue", "winback_list"])
def test_window_group_limit_is_applied_before_shuffle(spark, small_data, name):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(REPORTS[name](spark, small_data)),
    )


@pytest.mark.parametrize(
    ("max_bytes", "join"), [(10**6, "BroadcastHashJoin"), (10**4, "SortMergeJoin")]
)
def test_broadcast_threshold_uses_uncompressed_size(spark, settings, max_bytes, join):
    settings({MAX_BROADCAST_BYTES_KEY: str(max_bytes)})
    dimension = broadcast_if_small(
        spark.range(100).withColumn("title", lit("x" * 1000))
    )
    assert join in get_executed_plan(lookup_join(spark.range(10), dimension, ["id"]))


def test_hot_sku_triggers_skew_join_when_catalog_is_not_broadcast(spark, settings):
    settings(
        {
            MAX_BROADCAST_BYTES_KEY: "0",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    constant_columns = ["timestamp_ntz'2025-01-01' AS created_at", "'EUR' AS currency"]
    lines = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(mod(id, 3) = 0, '0', string(mod(id, 1000))) AS sku",
        *constant_columns,
        *(
            f"id AS {name}"
            for name in ("order_id", "line_pos", "quantity", "units", "gross", "net")
        ),
    )
    variants = spark.range(1000).selectExpr(
        "timestamp_ntz'2025-01-01' AS published_at",
        "1 AS cost_amount",
        *(
            f"string(id) AS {name}"
            for name in (
                "sku",
                "product_id",
                "variant_pos",
                "variant_id",
                "product_type",
                "vendor",
                "cost_currency",
            )
        ),
    )
    assert "SortMergeJoin(skew=true)" in get_executed_plan(
        new_product_sales(lines, variants).groupBy("sku").sum("net")
    )
