"""Tests for shuffle volume and task size in per-customer aggregations. All customers are synthetic."""

from collections.abc import Iterator
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lit,
    spark_partition_id,
    to_date,
)

from tests.samples import make_purchase, write_tables
from tests.support import assert_same_rows
from tillwise.customers import retention, rfm
from tillwise.customers.profile import customer_profile
from tillwise.customers.queries import read_clean_purchases
from tillwise.models import outlook
from tillwise.operators.grouping import ROWS_PER_TASK_KEY, summarize_groups

CUTOFFS = [date(2025, 4, 1), date(2025, 7, 1), date(2025, 10, 1)]
NUM_PURCHASES = 1200


@pytest.fixture
def clean(spark, tmp_path) -> DataFrame:
    """Return a year of purchases by 200 customers plus a shared account (hot key) with a third of the rows."""
    rows = [
        make_purchase(
            f"c{n % 200}" if n % 3 else "shared",
            n * 0.3,
            n * 37 % 101,
            order_id=str(n) if n % 7 else None,
            product_type=f"type {n % 5}",
            country=f"country {n % 11}" if n % 4 else None,
        )
        for n in range(NUM_PURCHASES)
    ]
    return read_clean_purchases(
        spark, write_tables(tmp_path / "data", {"purchases": rows})
    )


@pytest.fixture
def stored_by(monkeypatch, settings):
    """Disable AQE and return a spy that captures the DataFrames passed to a module's materialization function."""
    settings({"spark.sql.adaptive.enabled": "false"})

    def spy(module, func_name: str) -> list[DataFrame]:
        captured_dfs = []
        original_func = getattr(module, func_name)
        monkeypatch.setattr(
            module,
            func_name,
            lambda df, *args: captured_dfs.append(df) or original_func(df, *args),
        )
        return captured_dfs

    return spy


def find_shuffle_nodes(df: DataFrame) -> Iterator:
    def find_exchanges(node) -> Iterator:
        if node.nodeName() == "Exchange":
            yield node
        for i in range(node.children().size()):
            yield from find_exchanges(node.children().apply(i))

    df.collect()
    return find_exchanges(df._jdf.queryExecution().executedPlan())


def count_shuffled_rows(df: DataFrame) -> int:
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in find_shuffle_nodes(df)
    )


def make_purchases_with_key(spark, num_rows: int, row_key_expr: str) -> DataFrame:
    """Generate a year of purchases with an amount of 10 each and ten rows per customer."""
    return spark.range(num_rows).selectExpr(
        f"bigint({row_key_expr}) AS row_key",
        "string(id div 10) AS email",
        "timestamp_ntz'2025-01-01' + make_dt_interval(int(id * 37 % 360)) AS purchased_at",
        "CAST(10 AS decimal(19, 4)) AS amount",
    )


@pytest.mark.parametrize("rows", [20_000, 80_000])
def test_rows_per_task_stay_bounded_as_table_grows(spark, settings, rows):
    settings({ROWS_PER_TASK_KEY: "2000"})
    skewed_df = spark.range(rows).selectExpr(
        "id", "CASE id % 4 WHEN 0 THEN -1 WHEN 1 THEN NULL ELSE id div 8 END AS key"
    )

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return df.groupBy("key").agg(F.sum("id"), count_distinct(col("id") % 3))

    def count_rows_by_task(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("task", spark_partition_id()).groupBy("key", "task").count()
        )

    assert_same_rows(
        summarize_groups(skewed_df, ["key"], ["id"], aggregate_totals),
        aggregate_totals(skewed_df),
    )
    task_counts = summarize_groups(
        skewed_df.repartition(4, "id").localCheckpoint(),
        ["key"],
        ["id"],
        count_rows_by_task,
    ).toPandas()
    assert task_counts[task_counts.key >= 0].groupby("task")["count"].sum().max() < 2000
    assert (task_counts.key == -1).sum() == task_counts.key.isna().sum() == 4


def test_segment_migration_shuffles_each_purchase_once_across_cutoffs(
    clean, settings, stored_by
):
    totals = stored_by(rfm, "materialize_observing")
    migrations = retention.segment_migration(clean, CUTOFFS).collect()
    assert 0 < count_shuffled_rows(*totals) <= NUM_PURCHASES
    settings({ROWS_PER_TASK_KEY: "256"})
    assert_same_rows(retention.segment_migration(clean, CUTOFFS), migrations)


def test_frequency_rank_splits_each_customer_base_across_tasks(spark, settings):
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )
    customers = spark.range(200_000).selectExpr(
        "string(id) AS email", "id % 5 AS frequency"
    )
    metrics = customers.withColumn("base", explode(lit([1, 2])))
    ranked = rfm.frequency_rank(metrics, ["base"]).withColumn(
        "task", spark_partition_id()
    )
    tasks = (
        ranked.groupBy("task")
        .agg(count("*").alias("rows"), F.sum("frequency_rank").alias("ranks"))
        .collect()
    )
    assert max(task.rows for task in tasks) < 100_000
    assert sum(task.ranks for task in tasks) == 200_000 * 200_001


def test_churn_prediction_shuffles_each_purchase_once_across_origins(clean, stored_by):
    histories = stored_by(outlook, "materialize")
    assert outlook.churn_prediction(clean, CUTOFFS[-1]).count() == 201
    assert 0 < count_shuffled_rows(*histories) <= NUM_PURCHASES


def test_clv_forecast_shuffles_each_purchase_once_and_preserves_hot_key_history(
    clean, settings, stored_by
):
    histories = stored_by(outlook, "materialize")
    forecast = outlook.clv_forecast(clean, CUTOFFS[-1]).collect()
    assert 0 < count_shuffled_rows(*histories) <= NUM_PURCHASES
    assert (
        sum(row.past_revenue + row.actual_revenue for row in forecast)
        == clean.agg(F.sum("amount")).first()[0]
    )
    settings({ROWS_PER_TASK_KEY: "256"})
    assert_same_rows(
        outlook.build_customer_histories(clean, CUTOFFS[-1], 90), *histories
    )


@pytest.mark.parametrize("rows, row_key", [(40_000, "NULL"), (80_000, "id % 3")])
def test_clv_forecast_bounds_task_size_without_unique_row_keys(
    spark, settings, stored_by, rows, row_key
):
    settings({ROWS_PER_TASK_KEY: "2000"})
    histories = stored_by(outlook, "materialize")
    forecast = outlook.clv_forecast(
        make_purchases_with_key(spark, rows, row_key), CUTOFFS[-1]
    ).collect()
    assert rows / histories[0].rdd.getNumPartitions() < 2500
    assert [row.past_revenue + row.actual_revenue for row in forecast] == [100] * (
        rows // 10
    )


def test_outlook_shuffles_each_purchase_before_cutoff_once(clean, stored_by):
    histories = stored_by(outlook, "materialize")
    assert outlook.customer_outlook(clean, CUTOFFS[-1]).count() == 201
    assert (
        count_shuffled_rows(*histories)
        == clean.where(to_date("purchased_at") < CUTOFFS[-1]).count()
    )


def test_outlook_bounds_task_size_with_null_row_keys(spark, settings, stored_by):
    settings({ROWS_PER_TASK_KEY: "2000"})
    histories = stored_by(outlook, "materialize")
    assert (
        outlook.customer_outlook(
            make_purchases_with_key(spark, 40_000, "NULL"), date(2026, 1, 1)
        ).count()
        == 4000
    )
    assert 40_000 / histories[0].rdd.getNumPartitions() < 2500


def test_profile_does_not_shuffle_partial_aggregates_or_derived_columns(
    clean, settings, stored_by
):
    totals = stored_by(rfm, "materialize_observing")
    profile = customer_profile(clean)
    shuffled_columns = {
        name
        for node in find_shuffle_nodes(profile)
        for name in node.schema().fieldNames()
    }
    assert "monetary" in shuffled_columns and not shuffled_columns & {
        "rfm_segment",
        "churn_flag",
        "expected_lifespan_years",
        "clv",
    }
    assert count_shuffled_rows(*totals) == NUM_PURCHASES
    settings({ROWS_PER_TASK_KEY: "256"})
    assert_same_rows(customer_profile(clean), profile)
