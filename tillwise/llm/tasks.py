"""Helpers for running NumPy code and accessing shared storage inside Spark tasks."""

import ctypes
import io
import platform
import re
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.session import scratch_path
from tillwise.sources.files import HadoopDirectory

Columns = Sequence[pa.Array | np.ndarray | Sequence]

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain sequences of columns in ``schema`` order."""
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)
        release_free_memory()

    return df.mapInArrow(process_partition, spark_schema)


def release_free_memory() -> None:
    """Release freed memory to the OS. Arrow and libc would otherwise retain it for the life of the process."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file on shared storage for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def unique_file_name(stem: str, suffix: str) -> str:
    """Return a file name that is unique across task attempts."""
    return f"{stem}-{uuid.uuid4().hex}{suffix}"


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Open an output stream on shared storage. The file has an ``.open`` suffix until the write completes."""
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    with filesystem.open_output_stream(
        f"{path}.open", compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(f"{path}.open", path)


def ship_library(spark: SparkSession) -> None:
    """Make Tillwise importable on executors that do not have it installed."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(__file__).resolve().parents[1]
    zip_buffer = io.BytesIO()
    # If the package runs from a zip file, it was submitted with --py-files and the executors already have it.
    if package_dir.is_dir():
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        uri = f"{HadoopDirectory(spark, scratch_path(spark, 'library')).full_path()}/{unique_file_name('tillwise', '.zip')}"
        with new_file(uri) as stream:
            stream.write(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(uri)
    _contexts_with_library.add(spark.sparkContext)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
