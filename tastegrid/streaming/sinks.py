"""Exactly-once sinks."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tastegrid.sources.scratch import materialize, scratch_scope
from tastegrid.sources.store import TableStore

Progress = dict[str, int]


def append_to_folder(stream: DataFrame, folder: str) -> DataStreamWriter:
    """Append rows to the Parquet table `<folder>/table`, whose metadata log hides uncommitted batches."""
    return stream.writeStream.format("parquet").options(
        path=f"{folder}/table", checkpointLocation=f"{folder}/checkpoint"
    )


def read_appended(stream: DataFrame, folder: str) -> DataFrame:
    """Read the rows that `append_to_folder` has written for the stream so far."""
    return stream.sparkSession.read.schema(stream.schema).parquet(f"{folder}/table")


def commit_each_batch(
    stream: DataFrame,
    store: TableStore,
    commit_fn: Callable[[DataFrame, Progress], None],
) -> DataStreamWriter:
    """Call `commit_fn(batch, progress)` per micro-batch. It must commit once, with `progress` as properties.

    The store then records the latest batch id atomically with that batch's changes. This makes writes
    idempotent: a batch that Spark replays after a restart is detected and skipped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            # Evaluate every batch exactly once, even a replayed one, because that advances the streaming state.
            materialized_df = materialize(batch_df, reader=store.spark)
            store.refresh()
            if batch_id > store.properties.get("batch_id", -1):
                commit_fn(materialized_df, {"batch_id": batch_id})

    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{store.root}/_checkpoint"
    )
