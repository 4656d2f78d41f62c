"""Replay a stored table into a streaming job in arrival order, as in a backfill."""

import math
from collections import deque
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tastegrid.operators.frames import union_all
from tastegrid.operators.partitioning import compute_range_boundaries, with_range_index
from tastegrid.sources.rating_files import escape_leading_bom
from tastegrid.sources.scratch import scratch_folder

MIN_REPLAY_BATCHES = 3
MAX_REPLAY_BATCH_ROWS = 200_000_000


def compute_batch_boundaries(
    *arrival_dfs: DataFrame, max_rows: int = MAX_REPLAY_BATCH_ROWS
) -> list[float]:
    """Return boundaries that split single-column arrival time DataFrames into batches of up to ~`max_rows` rows."""
    times = union_all(df.toDF("arrival") for df in arrival_dfs)
    n_rows = times.count()
    return compute_range_boundaries(
        times, "arrival", max(MIN_REPLAY_BATCHES, math.ceil(n_rows / max_rows)), n_rows
    )


class Replay:
    """Replays a table's rows, unchanged, as a file stream in batches of bounded size."""

    def __init__(
        self,
        table: DataFrame,
        arrival: Column,
        file_format: str = "parquet",
        cuts: Sequence[float] | None = None,
    ):
        """Stage batches in ascending order of `arrival`, which must be numeric and non-null.

        All batches are written in one pass. Replays with the same batch boundaries (`cuts`) stay in sync.
        """
        self._spark = table.sparkSession
        self._format = file_format
        cuts = compute_batch_boundaries(table.select(arrival)) if cuts is None else cuts
        self._inbox, self._waiting = (
            scratch_folder(self._spark),
            scratch_folder(self._spark) / "deliveries",
        )
        batched_df = with_range_index(
            table.withColumn("arrival", arrival), "arrival", cuts, "delivery"
        ).drop("arrival")
        batched_df.write.partitionBy("delivery").parquet(str(self._waiting))
        self._due = deque(range(len(cuts) + 1))
        reader = (
            self._spark.readStream.format(file_format)
            .schema(table.schema)
            .option("recursiveFileLookup", True)
        )
        self.stream = reader.load(str(self._inbox))

    @property
    def finished(self) -> bool:
        return not self._due

    def deliver(self) -> None:
        """Publish the next pending batch, if any, to the stream's input directory."""
        if self._due:
            batch_id = self._due.popleft()
            staged_path = self._waiting / f"delivery={batch_id}"
            target_path = self._inbox / str(batch_id)
            if staged_path.exists() and self._format == "parquet":
                staged_path.rename(target_path)
                return
            batch_df = self._spark.read.schema(self.stream.schema).parquet(
                *staged_path.matches()
            )
            if self._format == "text":
                batch_df = batch_df.select(escape_leading_bom("value"))
            batch_df.write.save(str(target_path), self._format)


def process_available(writer: DataStreamWriter) -> None:
    """Start a streaming query from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay_to_completion(replays: list[Replay], *writers: DataStreamWriter) -> None:
    """Publish one batch per replay and run each query in turn, repeating until all replays finish."""
    while True:
        for replay in replays:
            replay.deliver()
        for writer in writers:
            process_available(writer)
        if all(replay.finished for replay in replays):
            return
