"""Store a job's output tables as plain Parquet or CSV directories, with atomic multi-table commits.

::

    <root>/<table>/commit=0000000003-1f0c9a2e/...   data files written by one commit
    <root>/_commits/0000000003.json                 manifest of each table's directories as of that commit

Data is always written to new directories and becomes visible once the commit manifest is published. A job that fails
midway therefore leaves the existing tables intact, and a job can read a table while replacing it. Nothing is ever
overwritten or deleted; ``superseded`` lists what a retention policy can delete. Concurrent writers are not supported.
"""

import dataclasses
import json
import logging
import uuid
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StringType, StructType

from tillwise.operators.joins import pruned_semi_join
from tillwise.operators.top import latest_per_key
from tillwise.session import run_concurrently, scratch_path
from tillwise.sources.files import HadoopDirectory

log = logging.getLogger(__name__)

COMMIT_COLUMN = "commit"
DELETED_COLUMN = "is_deleted"

# Tiered compaction threshold: once this many of a table's directories each cover the same number of commits, they are
# merged into one. Directory count and write amplification then grow only logarithmically with the number of commits.
MERGE_FOLDERS = 16

# Keep Parquet pages small, since a point lookup in a file sorted by its key reads one page.
SMALL_PARQUET_PAGE_OPTIONS = {"parquet.page.row.count.limit": "512"}

# Standard CSV quoting. Null is written as an empty field and an empty string as "", so both round-trip.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class TableLayout:
    """Storage metadata for a table. ``folders`` maps each data directory to the number of commits it covers."""

    schema: dict
    is_incremental: bool
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    folders: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class Change:
    """A pending write to one table: its rows and write mode. Created by ``replace``, ``append`` or ``upsert``."""

    rows: DataFrame
    layout: TableLayout


def replace(
    df: DataFrame,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
    **options: str,
) -> Change:
    """Build a change that replaces the table's contents with ``df``."""
    if file_format not in ("parquet", "csv"):
        raise ValueError(f"tables are written as parquet or csv, not {file_format}")
    default_options = CSV_OPTIONS if file_format == "csv" else {}
    return Change(
        df,
        TableLayout(
            df.schema.jsonValue(),
            False,
            (),
            partition_by,
            file_format,
            default_options | options,
        ),
    )


def append(
    df: DataFrame, partition_by: Sequence[str] = (), found_by: str | None = None
) -> Change:
    """Build a change that appends ``df``. ``found_by`` is an optional lookup column by which the files are sorted."""
    df, options = (
        (df.sortWithinPartitions(found_by), SMALL_PARQUET_PAGE_OPTIONS)
        if found_by
        else (df, {})
    )
    return Change(
        df, TableLayout(df.schema.jsonValue(), True, (), partition_by, options=options)
    )


def upsert(df: DataFrame, key: Sequence[str]) -> Change:
    """Build a change that upserts ``df``, which must be unique on ``key``.

    A row whose ``DELETED_COLUMN`` is true is a tombstone that deletes the stored row. Only the changed rows are
    written; reads select the latest row for each key (merge-on-read).
    """
    df = (
        df
        if DELETED_COLUMN in df.columns
        else df.withColumn(DELETED_COLUMN, lit(False))
    )
    return Change(
        df.sortWithinPartitions(*key),
        TableLayout(
            df.schema.jsonValue(), True, key, options=SMALL_PARQUET_PAGE_OPTIONS
        ),
    )


class TableStore:
    """The tables under one output directory, as of the latest commit that this instance has loaded or written."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._commits = HadoopDirectory(spark, f"{self.root}/_commits")
        commit_files = [
            name for name in self._commits.names() if name.endswith(".json")
        ]
        manifest = (
            json.loads(self._commits.read_text(commit_files[-1]))
            if commit_files
            else {}
        )
        self.version: int = manifest.get("version", 0)
        self.progress: dict = manifest.get("progress", {})
        self._layouts = {
            table: TableLayout(**layout)
            for table, layout in manifest.get("tables", {}).items()
        }

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty store in the shared scratch directory, which is deleted on application exit."""
        return cls(spark, scratch_path(spark, "store"))

    def __contains__(self, table: str) -> bool:
        return table in self._layouts

    def tables(self) -> list[str]:
        """Return the sorted names of the stored tables."""
        return sorted(self._layouts)

    def folders(self, table: str) -> list[str]:
        """Return a table's data directories. A replaced table has exactly one, which other tools can read directly."""
        return [
            f"{self.root}/{table}/{name}"
            for name in sorted(self._layout(table).folders)
        ]

    def superseded(self) -> list[str]:
        """List the directories of superseded and aborted commits. They are safe to delete while no job uses the store."""
        return [
            f"{self.root}/{table}/{name}"
            for table, layout in self._layouts.items()
            for name in HadoopDirectory(self.spark, f"{self.root}/{table}").names()
            if name.startswith(f"{COMMIT_COLUMN}=") and name not in layout.folders
        ]

    def read(self, table: str, matching: DataFrame | None = None) -> DataFrame:
        """Read a table's current rows, optionally filtered by a semi join on the single column of ``matching``.

        For a keyed table, that column must be part of the key. The filter is applied before versions are deduplicated,
        so a small batch can be merged without sorting the whole table.
        """
        layout = self._layout(table)
        df = self._read_folders(table, list(layout.folders), matching)
        return (
            df.filter(~col(DELETED_COLUMN)).drop(DELETED_COLUMN) if layout.key else df
        )

    def commit(
        self, changes: Mapping[str, Change], verify: bool = False, **progress: int | str
    ) -> None:
        """Write changes to multiple tables and commit them atomically.

        With ``verify``, Parquet files are read back before the commit to validate their schema and row count.
        ``progress`` is checkpointed in the same commit, so a restarted job knows exactly where to resume.
        """
        write_tasks = [
            partial(self._apply, table, change, verify)
            for table, change in changes.items()
        ]
        updated_layouts = run_concurrently(
            [change.rows for change in changes.values()], write_tasks
        )
        version = self.version + 1
        layouts = self._layouts | dict(zip(changes, updated_layouts))
        manifest = {
            "version": version,
            "progress": self.progress | progress,
            "tables": layouts,
        }
        self._commits.publish_text(
            f"{version:010d}.json", json.dumps(manifest, default=dataclasses.asdict)
        )
        self.version, self.progress, self._layouts = (
            version,
            manifest["progress"],
            layouts,
        )
        log.info("commit %d under %s wrote %s", version, self.root, ", ".join(changes))

    def create_views(self, database: str) -> None:
        """Create or replace a catalog view for each replaced Parquet table, giving SQL and BI tools a stable name."""
        for table, layout in self._layouts.items():
            if layout.file_format == "parquet" and not layout.is_incremental:
                location = HadoopDirectory(self.spark, *self.folders(table)).full_path()
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {database}.{table} AS SELECT * FROM parquet.`{location}`"
                )

    def _layout(self, table: str) -> TableLayout:
        if table not in self:
            raise KeyError(f"no table {table} has been committed under {self.root}")
        return self._layouts[table]

    def _read_folders(
        self, table: str, folder_names: Sequence[str], matching: DataFrame | None = None
    ) -> DataFrame:
        layout = self._layout(table)
        path = f"{self.root}/{table}"
        columns = StructType.fromJson(layout.schema).names
        reader = self.spark.read.schema(
            StructType.fromJson(layout.schema).add(COMMIT_COLUMN, StringType())
        )
        if layout.file_format == "csv":
            # With any non-empty nullValue, Spark reads empty fields as null and preserves quoted empty strings.
            reader = reader.option("nullValue", uuid.uuid4().hex)
        df = reader.load(
            [f"{path}/{name}" for name in folder_names],
            layout.file_format,
            basePath=path,
            **layout.options,
        )
        if matching is not None:
            df = pruned_semi_join(df, matching)
        if layout.key and len(folder_names) > 1:
            df = latest_per_key(df, layout.key, [COMMIT_COLUMN])
        return df.select(*columns)

    def _apply(self, table: str, change: Change, verify: bool) -> TableLayout:
        """Write one table's change and return the layout to record in the commit."""
        folders = {}
        if change.layout.is_incremental and table in self:
            if (
                StructType.fromJson(self._layout(table).schema).simpleString()
                != change.rows.schema.simpleString()
            ):
                raise ValueError(
                    f"the new rows of {table} differ in schema from the stored ones"
                )
            folders = self._merge_folders(table)
        new_folder = self._write(
            table, f"{COMMIT_COLUMN}={self.version + 1:010d}", change, verify
        )
        return dataclasses.replace(change.layout, folders=folders | {new_folder: 1})

    def _merge_folders(self, table: str) -> dict[str, int]:
        layout = self._layout(table)
        ((commits_per_folder, folder_count),) = Counter(
            layout.folders.values()
        ).most_common(1)
        if folder_count < MERGE_FOLDERS:
            return layout.folders
        # The compacted directory reuses the number of its latest commit, which preserves version ordering.
        folder_names = sorted(
            name
            for name, commit_count in layout.folders.items()
            if commit_count == commits_per_folder
        )
        compacted_folder = self._write(
            table,
            folder_names[-1].split("-")[0],
            Change(self._read_folders(table, folder_names), layout),
            False,
        )
        remaining_folders = {
            name: commit_count
            for name, commit_count in layout.folders.items()
            if commit_count != commits_per_folder
        }
        return remaining_folders | {compacted_folder: commits_per_folder * folder_count}

    def _write(self, table: str, prefix: str, change: Change, verify: bool) -> str:
        df = change.rows
        layout = change.layout
        folder_name = f"{prefix}-{uuid.uuid4().hex[:8]}"
        if layout.partition_by:
            # Rebalance to limit the files per partition while still splitting skewed partitions across tasks.
            df = df.hint("rebalance", *layout.partition_by)
        path = f"{self.root}/{table}/{folder_name}"
        observation = Observation()
        if verify:
            df = df.observe(observation, count("*").alias("rows"))
        df.write.save(
            path,
            layout.file_format,
            partitionBy=list(layout.partition_by) or None,
            **layout.options,
        )
        if verify:
            self._verify(
                path,
                change.rows.drop(*layout.partition_by).schema,
                observation.get["rows"],
            )
        return folder_name

    def _verify(self, path: str, schema: StructType, expected_count: int) -> None:
        written_df = self.spark.read.schema(schema).parquet(path)
        files = written_df.inputFiles()
        if (
            files
            and self.spark.read.parquet(files[0]).schema.simpleString()
            != schema.simpleString()
        ):
            raise OSError(f"{path} does not read back with the schema that was written")
        if written_df.count() != expected_count:
            raise OSError(
                f"{path} does not read back with the {expected_count} rows that were written"
            )
