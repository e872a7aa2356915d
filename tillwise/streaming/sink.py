"""Exactly-once streaming sink that commits micro-batches to a ``TableStore``."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillwise.sources.store import Change, TableStore


def build_batch_commit_writer(
    stream_df: DataFrame,
    store: TableStore,
    build_changes: Callable[[DataFrame], Mapping[str, Change]],
    output_mode: str = "append",
    settings: object = None,
) -> DataStreamWriter:
    """Build a writer that commits ``build_changes(batch_df)`` for each micro-batch. The caller sets a trigger and starts it.

    The batch ID is committed together with the tables to make writes idempotent. If the job stops after the commit but
    before Spark checkpoints the batch, the replayed batch is detected and skipped. The checkpoint is located inside
    the store, since neither is usable without the other. ``settings`` are the parameters that determine the table
    contents and must not change across restarts.
    """
    stored_settings = store.progress.get("settings", repr(settings))
    if stored_settings != repr(settings):
        raise ValueError(
            f"the tables under {store.root} were built with {stored_settings}; start anew for {settings!r}"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.progress.get("batch", -1):
            store.commit(
                build_changes(batch_df), batch=batch_id, settings=stored_settings
            )
        else:
            # Stateful operators save their state only when their output is consumed.
            batch_df.write.format("noop").mode("append").save()

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{store.root}/_stream"
    )
    return writer.foreachBatch(commit_batch)


def process_available_data(writer: DataStreamWriter) -> None:
    """Process all currently available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
