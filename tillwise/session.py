"""Spark session setup and helpers for materializing intermediate results in a shared directory."""

import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache, wraps
from typing import Any, TypeVar
from weakref import WeakKeyDictionary

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession

from tillwise.sources.files import HadoopDirectory

Built = TypeVar("Built")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_LISTED_KEYS = 256

# None of these settings affects query results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Let adaptive query execution split skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state has one row per customer, order or product, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Reports and micro-batches repeat the same steps, so cache generated code and reduce plan-building overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # When merging a small batch, push its keys down as an IN filter on the target table's Parquet page index.
    "spark.sql.parquet.pushdown.inFilterThreshold": str(MAX_LISTED_KEYS),
}

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("tillwise").config(
        map=RECOMMENDED_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory accessible to all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder on storage that the whole cluster shares"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tillwise-"))
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path in the shared directory. Its contents are deleted when the application exits."""
    path = f"{get_shared_dir(spark).rstrip('/')}/tillwise-{label}-{uuid.uuid4().hex}"
    HadoopDirectory(spark, path).create_temporary()
    return f"{path}/data"


def materialize(df: DataFrame, **parquet_options: str) -> DataFrame:
    """Write ``df`` to Parquet in the shared directory and return a DataFrame that reads it back.

    This truncates the lineage and survives executor loss. Unlike a row-based checkpoint, it allows column pruning
    downstream, and joins are planned from the actual size instead of an estimate that blows up in iterative jobs.
    """
    path = scratch_path(df.sparkSession, "step")
    df.write.options(**parquet_options).parquet(path)
    materialized = df.sparkSession.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized] = path
    return materialized


def materialize_observing(df: DataFrame, aggregate: Column) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and also return an aggregate over all rows, observed during the write with no extra pass."""
    observation = Observation()
    return (
        materialize(df.observe(observation, aggregate.alias("value"))),
        observation.get["value"],
    )


def delete_materialized(materialized: DataFrame) -> None:
    """Delete the files of a ``materialize`` result that will not be read again, such as a previous iteration's."""
    HadoopDirectory(
        materialized.sparkSession, _materialized_paths.pop(materialized)
    ).remove()


def collect_bounded(df: DataFrame, max_rows: int) -> list[Row]:
    """Collect a small DataFrame to the driver, raising ``ValueError`` if it has more than ``max_rows`` rows."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} rows of {', '.join(df.columns)}")
    return rows


def built_once(builder: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize a column expression builder per SparkContext, since large expressions take thousands of JVM calls."""
    cached_builder = cache(lambda spark_context, *args: builder(*args))
    return wraps(builder)(
        lambda *args: cached_builder(SparkContext.getOrCreate(), *args)
    )


def run_concurrently(
    inputs: Sequence[DataFrame], actions: Sequence[Callable[[], Any]]
) -> list[Any]:
    """Run independent actions on ``inputs`` concurrently, so that straggler tasks do not leave the cluster idle.

    Actions run sequentially if any input contains a ``LocalRelation``. Spark evaluates those during planning, using
    expression objects that are shared between related plans and are not thread-safe.
    """
    if len(actions) < 2 or any(map(_has_local_relation, inputs)):
        return [action() for action in actions]
    spark = inputs[0].sparkSession
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _has_local_relation(df: DataFrame) -> bool:
    return (
        "LocalRelation"
        in df._jdf.queryExecution().analyzed().collectLeaves().toString()
    )
