"""Each stream, given shuffled input and restarted twice, must match the batch result over all rows."""

from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_rows import make_edge_case_tables
from tests.samples import (
    make_arrow_table,
    day_timestamp,
    make_df,
    iso_timestamp,
    make_line_item,
    order,
    make_order_node,
    page,
    make_product,
    make_product_node,
    make_purchase,
    response,
    make_variant,
    write_tables,
)
from tests.stops import make_failing_store
from tests.support import assert_same_rows, run_duckdb_query
from tillwise.config import CustomerRules
from tillwise.portable_sql import portable_sql
from tillwise.sources.replay import replay_table, read_parquet_stream
from tillwise.sources.store import TableStore, append
from tillwise.sources.tables import read_table
from tillwise.streaming import customers, orders, stock
from tillwise.streaming.sink import process_available_data, build_batch_commit_writer

# Report name -> (job, streaming inputs, static inputs, output table name or function that reads the result).
STREAMS = {
    "stream_customer_value": (
        customers.track_customer_value,
        ["purchases"],
        [],
        "customer_value",
    ),
    "stream_churn_spells": (
        customers.track_churn_spells,
        ["purchases"],
        [],
        customers.churn_spells,
    ),
    "stream_order_lines": (
        orders.append_order_lines,
        ["order_pages"],
        ["product_pages"],
        "order_lines",
    ),
    "stream_daily_orders": (
        orders.track_daily_orders,
        ["order_docs"],
        [],
        "daily_orders",
    ),
    "stream_launch_performance": (
        orders.track_launch_performance,
        ["order_docs"],
        ["product_docs"],
        orders.launch_figures,
    ),
    "stream_stock_alerts": (
        stock.track_stock_alerts,
        ["product_docs"],
        [],
        stock.open_stock_alerts,
    ),
    "stream_oversell_alerts": (
        stock.track_oversell_alerts,
        ["order_docs", "product_docs"],
        [],
        "oversell_alerts",
    ),
}


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that adds a Parquet file to a table's landing directory and returns the table's stream."""

    def write_landing_file(table: str, rows: list[dict]):
        landing_dir = tmp_path / "landing" / table
        landing_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table, rows),
            landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
        )
        return read_parquet_stream(spark, str(landing_dir), table, files_per_batch=1)

    return write_landing_file


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_with_out_of_order_input_and_restarts(
    spark, settings, store, land, tmp_path, name
):
    settings({"spark.sql.shuffle.partitions": "2"})
    job, streaming_tables, static_tables, result_source = STREAMS[name]
    tables = make_edge_case_tables(seed=5)
    data_dir = write_tables(tmp_path / "data", tables)
    streams = []
    for table in streaming_tables:
        rows = Random(1).sample(
            make_arrow_table(table, tables[table]).to_pylist(), len(tables[table])
        )
        streams.append([land(table, rows[start::3]) for start in range(3)][-1])
    inputs = [
        *streams,
        *(read_table(spark, data_dir, table) for table in static_tables),
    ]

    for commits, after_publishing in ((1, False), (0, True)):
        with pytest.raises(StreamingQueryException, match="Stop"):
            process_available_data(
                job(make_failing_store(store, commits, after_publishing), *inputs)
            )
    store = TableStore(spark, store.root)
    process_available_data(job(store, *inputs))

    expected = run_duckdb_query(portable_sql(name), data_dir)
    actual_df = (
        store.read(result_source)
        if isinstance(result_source, str)
        else result_source(store)
    )
    assert expected.num_rows > 0
    assert_same_rows(actual_df.select(*expected.column_names).toArrow(), expected)


def test_replay_emits_all_rows_across_micro_batches(spark, store, small_data):
    process_available_data(
        build_batch_commit_writer(
            replay_table(spark, small_data, "purchases", 4),
            store,
            lambda batch_df: {"seen": append(batch_df)},
        )
    )
    assert len(store.folders("seen")) == 4
    assert_same_rows(store.read("seen"), read_table(spark, small_data, "purchases"))


def test_late_purchase_merges_two_churn_spells(store, land):
    process_available_data(
        customers.track_churn_spells(
            store, land("purchases", [make_purchase("a", 0), make_purchase("a", 91)])
        )
    )
    expected_spells = [
        ("a", day_timestamp(0), day_timestamp(0), 1, 10, True),
        ("a", day_timestamp(91), day_timestamp(91), 1, 10, False),
    ]
    assert_same_rows(customers.churn_spells(store), expected_spells)
    process_available_data(
        customers.track_churn_spells(
            store, land("purchases", [make_purchase("a", 0.5)])
        )
    )
    assert_same_rows(
        customers.churn_spells(store),
        [("a", day_timestamp(0), day_timestamp(91), 3, 30, False)],
    )


def test_restart_with_different_rules_raises(store, land):
    purchases = land("purchases", [make_purchase("a", 0)])
    process_available_data(customers.track_churn_spells(store, purchases))
    with pytest.raises(ValueError, match="built with {'churn_days': 90}"):
        customers.track_churn_spells(store, purchases, CustomerRules(churn_days=30))


def test_launch_is_removed_when_its_only_order_is_cancelled(spark, store, land):
    products = make_df(spark, "product_docs", [make_product("p", [make_variant("A")])])
    for fetched_day, cancelled_at, expected_count in (
        (11, None, 1),
        (13, iso_timestamp(12), 0),
        (12, None, 0),
    ):
        order_version = order(
            "o", 11, [make_line_item("A")], fetched_day, cancelled_at=cancelled_at
        )
        process_available_data(
            orders.track_launch_performance(
                store, land("order_docs", [order_version]), products
            )
        )
        assert orders.launch_figures(store).count() == expected_count


def test_redelivered_pages_are_deduplicated(spark, store, land):
    products = make_df(
        spark,
        "product_pages",
        [page(response("products", [make_product_node("p", ["A"])]))],
    )
    valid_page = page(
        response("orders", [make_order_node("o", 20, [("A", 1, "1")])]), page_id=1
    )
    invalid_page = page("", page_id=2)
    land("order_pages", [valid_page, valid_page, invalid_page])
    process_available_data(
        orders.append_order_lines(
            store, land("order_pages", [valid_page, invalid_page]), products
        )
    )
    assert (store.read("order_lines").count(), store.read("quarantine").count()) == (
        1,
        1,
    )
