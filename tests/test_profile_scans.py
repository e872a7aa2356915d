"""Test how many times the profile jobs scan the purchases. All customer data is synthetic."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tests.samples import EXPORT_HEADER, make_export_lines, make_purchase, write_tables
from tests.support import assert_same_rows
from tillwise.customers import cleaning
from tillwise.customers.profile import customer_profile
from tillwise.customers.queries import read_trimmed_purchases
from tillwise.operators.grouping import ROWS_PER_TASK_KEY
from tillwise.plans import crm
from tillwise.sources.tables import read_table

# The shared account is a hot key with a third of these purchases.
TYPICAL_PURCHASES = [
    make_purchase(
        f"c{n % 50}" if n % 3 else "shared",
        n // 4,
        n * 37 % 101,
        order_id=str(n // 2),
        product_type=str(n),
    )
    for n in range(300)
]
EDGE_CASE_PURCHASES = [
    *[make_purchase("copies", 5, 90, row_key=7, order_id="7", product_type="again")]
    * 40,
    *(
        make_purchase("shared", n + 0.5, -n, row_key=None, product_type=f"no key {n}")
        for n in range(20)
    ),
    make_purchase(" ", 3, 0, order_id=""),
    make_purchase("outlier", 3, 10**6),
    make_purchase(None, 3),
    make_purchase("c1", None),
    make_purchase("c1", "31.02.2025"),
    make_purchase("c1", 3, None),
]
INCREMENTAL_PURCHASES = [("shared", 1), ("new", 99), ("c1", 500)] * 10
INCREMENTAL_EXPORT_LINES = make_export_lines(
    "later.csv",
    [
        EXPORT_HEADER,
        *(
            f"{email};11.1.2025;{amount};;;later {n};;;;;"
            for n, (email, amount) in enumerate(INCREMENTAL_PURCHASES)
        ),
    ],
)


@pytest.fixture(autouse=True)
def small_tasks(settings, monkeypatch):
    """Lower the size thresholds so the shared account is treated as a hot key and split into slices."""
    settings({ROWS_PER_TASK_KEY: "256"})
    monkeypatch.setattr("tillwise.customers.cleaning.MIN_SLICE_ROWS", 8, raising=False)


@pytest.fixture
def clean_rows_read(spark, monkeypatch):
    """Return an accumulator that counts the rows a job reads from its materialized clean purchases."""
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def instrumented_clean_once(*args) -> DataFrame:
        clean_df = cleaning.clean_once(*args)
        return clean_df.mapInArrow(count_rows, clean_df.schema)

    monkeypatch.setattr(crm, "clean_once", instrumented_clean_once)
    return rows_read


def refresh_profile(store, directory, rows: list[dict]) -> None:
    data_dir = write_tables(
        directory, {"purchases": rows, "purchase_csv": INCREMENTAL_EXPORT_LINES}
    )
    raw_df, lines_df = (
        read_table(store.spark, data_dir, table)
        for table in ("purchases", "purchase_csv")
    )
    crm.refresh_customer_profile(store, raw_df, lines_df)


def test_profile_job_computes_purchase_statistics_in_one_scan(
    spark, store, tmp_path, clean_rows_read
):
    data_dir = write_tables(tmp_path / "data", {"purchases": TYPICAL_PURCHASES})
    crm.write_customer_profile(store, read_table(spark, data_dir, "purchases"))
    assert clean_rows_read.value == (1 + 3) * len(TYPICAL_PURCHASES)


@pytest.mark.parametrize(
    "rows, rejected",
    [
        (TYPICAL_PURCHASES + EDGE_CASE_PURCHASES, 4),
        (EDGE_CASE_PURCHASES[-4:], 4),
        ([], 0),
    ],
    ids=["odd", "bad", "empty"],
)
def test_histogram_based_profile_matches_direct_computation(
    spark, store, tmp_path, rows, rejected
):
    data_dir = write_tables(tmp_path / "data", {"purchases": rows})
    crm.write_customer_profile(store, read_table(spark, data_dir, "purchases"))
    assert_same_rows(
        store.read("customer_profile"),
        customer_profile(read_trimmed_purchases(spark, data_dir)),
    )
    assert store.read("quarantine").count() == rejected


def test_refresh_builds_base_export_histogram_once_for_both_profiles(
    store, tmp_path, clean_rows_read
):
    for dir_name in ("first", "up to date"):
        refresh_profile(store, tmp_path / dir_name, TYPICAL_PURCHASES)
        assert clean_rows_read.value == (1 + 3 + 3) * len(TYPICAL_PURCHASES)


@pytest.mark.parametrize(
    "rows", [TYPICAL_PURCHASES + EDGE_CASE_PURCHASES, []], ids=["odd", "empty"]
)
def test_histogram_based_refresh_matches_full_recompute(spark, store, tmp_path, rows):
    refresh_profile(store, tmp_path / "apart", rows)
    incremental_rows = [
        make_purchase(email, 10, amount, product_type=f"later {n}")
        for n, (email, amount) in enumerate(INCREMENTAL_PURCHASES)
    ]
    combined_df = read_trimmed_purchases(
        spark,
        write_tables(tmp_path / "together", {"purchases": rows + incremental_rows}),
    )
    assert_same_rows(
        store.read("customer_profile").drop("digest"), customer_profile(combined_df)
    )


@pytest.mark.parametrize("row_key", ["id", "NULL"])
def test_histogram_is_compact_and_still_detects_hot_key(
    spark, settings, monkeypatch, row_key
):
    settings({ROWS_PER_TASK_KEY: "4096"})
    monkeypatch.setattr(cleaning, "MIN_SLICE_ROWS", 512)
    clean_df = spark.range(60_000, numPartitions=4).selectExpr(
        f"bigint({row_key}) AS row_key",
        "if(id % 3 = 0, 'shared', string(id div 6)) AS email",
        "string(id) AS order_id",
        "timestamp_ntz'2025-01-01' AS purchased_at",
        "CAST(id % 7 AS decimal(19, 4)) AS amount",
    )
    histogram = cleaning.build_amount_histogram(clean_df)
    assert histogram.count() < 5000
    assert_same_rows(
        histogram.groupBy("amount").sum("copies"), clean_df.groupBy("amount").count()
    )

    def count_rows_by_task(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("task", spark_partition_id()).groupBy("email", "task").count()
        )

    sample_df = cleaning.get_sampled_purchases(histogram)
    task_counts = cleaning.aggregate_by_customer(
        clean_df, count_rows_by_task, drawn=sample_df
    ).toPandas()
    assert (task_counts.email == "shared").sum() == 4
    assert (
        task_counts[task_counts.email != "shared"].groupby("task")["count"].sum().max()
        < 4096
    )
    if row_key == "id":
        slice_sizes = (
            clean_df.where("email = 'shared'")
            .groupBy(cleaning.build_purchase_ordering(clean_df, sample_df).slice)
            .count()
        )
        assert max(size for _, size in slice_sizes.collect()) < 4096
