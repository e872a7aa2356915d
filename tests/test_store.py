"""Test the table store and the shared checkpoint directory."""

from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, transform

from tests.samples import day_timestamp
from tests.support import assert_same_rows
from tillwise import session
from tillwise.sources import store as storage
from tillwise.sources.store import DELETED_COLUMN, TableStore, append, replace, upsert


def test_replace_drops_stale_partitions_without_deleting_files(spark, store):
    monthly_df = spark.createDataFrame(
        [(1, "2025-01"), (2, "2025-02"), (3, None)], "id int, month string"
    )
    store.commit({"lines": replace(monthly_df, ["month"])}, verify=True)
    assert_same_rows(store.read("lines"), monthly_df)
    previous_dirs = store.folders("lines")

    store.commit(
        {"lines": replace(store.read("lines").filter("id = 2"), ["month"])}, verify=True
    )
    assert_same_rows(TableStore(spark, store.root).read("lines"), [(2, "2025-02")])
    assert_same_rows(spark.read.parquet(*store.folders("lines")).select("id"), [(2,)])
    assert (
        store.superseded() == previous_dirs
        and Path(previous_dirs[0], "month=2025-01").is_dir()
    )


def test_failed_commit_leaves_all_tables_unchanged(spark, store):
    store.commit({"a": append(spark.range(1)), "b": append(spark.range(1))}, batch=0)
    failing_df = spark.range(1).filter(assert_true(col("id") > 0).isNull())
    with pytest.raises(PySparkException):
        store.commit({"a": append(spark.range(5)), "b": append(failing_df)}, batch=1)

    reopened = TableStore(spark, store.root)
    assert (reopened.read("a").count(), reopened.progress) == (1, {"batch": 0})
    reopened.commit({"a": append(spark.range(5))}, batch=1)
    assert (reopened.read("a").count(), reopened.read("b").count()) == (6, 1)


def test_upserts_and_deletes_survive_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(storage, "MERGE_FOLDERS", 2)
    rng, expected_by_key = Random(1), {}
    for batch_id in range(11):
        rows = [
            (key, batch_id, rng.random() < 0.4)
            for key in rng.sample([None, *"abcdefghij"], 4)
        ]
        changes = spark.createDataFrame(
            rows, f"key string, n int, {DELETED_COLUMN} boolean"
        ).coalesce(1)
        store.commit(
            {"keyed": upsert(changes, ["key"]), "log": append(changes.select("n"))}
        )
        expected_by_key |= {
            key: None if is_deleted else (key, n) for key, n, is_deleted in rows
        }
        assert_same_rows(
            TableStore(spark, store.root).read("keyed"),
            filter(None, expected_by_key.values()),
        )

    lookup_keys = [None, "b", "f"]
    matched_df = store.read(
        "keyed", matching=spark.createDataFrame(zip(lookup_keys), "key string")
    )
    assert_same_rows(matched_df, filter(None, map(expected_by_key.get, lookup_keys)))
    assert_same_rows(store.read("log"), [(batch_id,) for batch_id in range(11)] * 4)
    assert len(store.folders("keyed")) <= 5


@pytest.mark.parametrize("separator", [",", ";"])
def test_csv_round_trips_strings_and_timestamps(spark, store, separator):
    texts = [
        None,
        "",
        " ",
        ' a "b"; c, ',
        '"',
        '""',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\r",
        "#",
        "null",
        "Ö🍃",
        "x" * 50_000,
    ]
    rows = [
        (text, day_timestamp(67.1).replace(microsecond=86), text) for text in texts
    ] + [(None, None, None)]
    df = spark.createDataFrame(rows, "first string, at timestamp_ntz, last string")
    store.commit({"t": replace(df, file_format="csv", sep=separator)})
    assert_same_rows(store.read("t"), rows)


def test_writes_sharing_a_local_relation_do_not_corrupt_each_other(spark, store):
    arrays_df = spark.sql(
        f"SELECT * FROM VALUES {', '.join(f'(array({n}, {n}))' for n in range(3000))} AS rows(items)"
    )
    copied_df = arrays_df.withColumn(
        "copy", transform("items", lambda item: item.cast("string").cast("int"))
    )
    store.commit({name: replace(copied_df) for name in "abcdef"})
    assert all(
        store.read(name).filter("items <> copy").isEmpty() for name in store.tables()
    )


def test_rejects_conflicting_commit_schema_mismatch_and_unknown_table(spark, store):
    concurrent_store = TableStore(spark, store.root)
    store.commit({"t": append(spark.range(1))})
    with pytest.raises(FileExistsError):
        concurrent_store.commit({"t": append(spark.range(2))})
    with pytest.raises(ValueError, match="schema"):
        store.commit({"t": append(spark.range(1).toDF("other"))})
    with pytest.raises(KeyError, match="no table"):
        store.read("missing")
    assert store.read("t").count() == 1


def test_materialize_writes_to_configured_checkpoint_dir(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            session.CHECKPOINT_DIR_KEY: str(tmp_path),
        }
    )
    assert all(
        str(tmp_path) in uri for uri in session.materialize(spark.range(3)).inputFiles()
    )


def test_only_materialized_tables_can_be_deleted(spark, small_data):
    materialized_df = session.materialize(spark.range(3))
    files = [Path(uri.removeprefix("file:")) for uri in materialized_df.inputFiles()]
    assert all(path.exists() for path in files)
    session.delete_materialized(materialized_df)
    assert not any(path.exists() for path in files)
    with pytest.raises(KeyError):
        session.delete_materialized(
            spark.read.parquet(f"{small_data}/purchases.parquet")
        )


def test_cluster_session_never_falls_back_to_local_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR_KEY):
        session.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_local_session_reuses_one_temp_dir(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    local_session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        session.get_shared_dir(local_session)
        == session.get_shared_dir(local_session)
        == str(*tmp_path.iterdir())
    )


def test_collect_bounded_raises_when_row_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="at most 2 rows"):
        session.collect_bounded(spark.range(3), 2)
