"""Online SGD: one gradient step per rating event, equivalent to processing the events in arrival order.

That order creates a dependency chain across users and items that block partitioning cannot split, so
training is parallel-in-time (parareal; Lions, Maday and Turinici, 2001). Events are range-partitioned
into slices of bounded size. Each iteration runs all slices in parallel from estimated start vectors,
then propagates each id's end vectors from slice to slice to refine the estimates.

Once the estimates converge, every slice starts where the previous one ended, which matches the sequential
result. That takes one iteration per slice at worst, and about a dozen for small step sizes regardless of
the slice count. Each id has one state row per slice (`Slices._stops`), so hot keys need no special handling.

Events and state rows are materialized once, bucketed by slice. An iteration shuffles only one vector
from each state row to that id's next slice, if any. The first slice of an iteration (`front`) has exact
start vectors, so its output is final and later iterations skip it.
"""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    lead,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from tastegrid.kernels.events import (
    check_convergence,
    finish_slice,
    propagate_start_vectors,
    run_slice,
)
from tastegrid.model import PAIR_KEYS, VECTOR_SCHEMA, explode_side_ids
from tastegrid.operators.frames import union_all
from tastegrid.operators.partitioning import group_by_index
from tastegrid.settings import SgdSettings
from tastegrid.sources.scratch import Buckets, materialize
from tastegrid.training.checks import require_finite

MAX_SLICE_EVENTS = 1_000_000
# With this many events, an id's update is sensitive to its start vector. Affects the iteration count, not the result.
HOT_KEY_MIN_EVENTS = 32
EVENT_ORDER = ("received_at", "event_id")
VECTOR_KEY = ["side", "id"]
LINK_SCHEMA = "side STRING, id BIGINT, source INT, slice INT"
RUN_SCHEMA = (
    f"{LINK_SCHEMA}, outcome ARRAY<DOUBLE>, start ARRAY<DOUBLE>, sums ARRAY<DOUBLE>"
)
ESTIMATE_SCHEMA = f"{LINK_SCHEMA}, features ARRAY<DOUBLE>"


class Slices:
    """Events partitioned by arrival order, plus a state row per slice and id holding the id's initial vector."""

    def __init__(self, events: DataFrame, vectors: DataFrame, max_events: int):
        self.count = 1 + math.ceil(events.count() / max_events)
        self.buckets = buckets = Buckets(events.sparkSession, "slice", self.count)
        partitioned_df = events.select(
            *PAIR_KEYS, "rating", *EVENT_ORDER
        ).repartitionByRange(self.count, *EVENT_ORDER)
        self._events = materialize(
            buckets.assign(partitioned_df, spark_partition_id()), buckets=buckets
        )
        id_window = Window.partitionBy(*VECTOR_KEY)
        counts = (
            self._events.select("slice", explode_side_ids())
            .groupBy("slice", *VECTOR_KEY)
            .count()
        )
        state_df = counts.select(
            "slice",
            *VECTOR_KEY,
            lag("slice").over(id_window.orderBy("slice")).isNull().alias("is_first"),
            lead("slice").over(id_window.orderBy("slice")).alias("next_slice"),
            (F.sum("count").over(id_window) >= HOT_KEY_MIN_EVENTS).alias("is_busy"),
        )
        self._stops = materialize(
            buckets.gather(state_df.join(vectors, VECTOR_KEY)), buckets=buckets
        )

    def run(
        self,
        kernel: Callable,
        estimates: list[DataFrame],
        settings: SgdSettings,
        schema: str,
        front: int = 0,
    ) -> DataFrame:
        """Run `kernel` on each slice from `front` onward. Without estimates, all use the initial vectors."""
        # A union preserves bucketing only if its first table's columns are not qualified by a table name.
        rank, step, inputs = (
            settings.rank,
            settings.step,
            self._stops.toDF(*self._stops.columns),
        )
        if estimates:
            inputs = inputs.unionByName(union_all(estimates), allowMissingColumns=True)
        inputs, events = (
            df.filter(col("slice") >= front) for df in (inputs, self._events)
        )
        return self.buckets.cogroup(
            inputs,
            events,
            lambda state, batch: kernel(state, batch, rank, step),
            schema,
        )


def apply_events(
    events: DataFrame,
    vectors: DataFrame,
    settings: SgdSettings = SgdSettings(),
    max_slice_events: int = MAX_SLICE_EVENTS,
) -> DataFrame:
    """Return updated vectors (side, id, features) for the ids in `events`, all of which must be in `vectors`."""
    slices, final, pending = Slices(events, vectors, max_slice_events), [], []
    for front in slices.buckets.labels[:-1]:
        refined = materialize(
            refine_start_vectors(final + pending, slices, front, settings),
            buckets=slices.buckets,
        )
        is_done = front == slices.buckets.labels[-2] or any(
            _has_converged(old, refined, slices, settings) for old in pending
        )
        final, pending = [*final, refined.filter(f"source = {front}")], [
            refined.filter(f"source > {front}")
        ]
        if is_done:
            break
    updated_vectors = materialize(
        slices.run(finish_slice, final + pending, settings, VECTOR_SCHEMA)
    )
    return require_finite(updated_vectors, settings.rank, "during online training")


def refine_start_vectors(
    estimates: list[DataFrame], slices: Slices, front: int, settings: SgdSettings
) -> DataFrame:
    """Run one iteration: a task per slice, then one per hash partition of the ids (at most two ids per event)."""
    rank = settings.rank
    step = settings.step
    n_partitions = 2 * slices.count
    partition = pmod(xxhash64(*VECTOR_KEY), lit(n_partitions)).cast("int")
    results = slices.run(
        partial(run_slice, front=front), estimates, settings, RUN_SCHEMA, front
    ).withColumn("share", partition)
    grouped = group_by_index(results, "share", n_partitions)
    return slices.buckets.gather(
        grouped.applyInArrow(
            lambda rows: propagate_start_vectors(rows, rank, step), ESTIMATE_SCHEMA
        )
    )


def _has_converged(
    previous: DataFrame, current: DataFrame, slices: Slices, settings: SgdSettings
) -> bool:
    rank, schema = settings.rank, "settled BOOLEAN"
    checks_df = slices.buckets.cogroup(
        previous, current, lambda old, new: check_convergence(old, new, rank), schema
    )
    return all(row.settled for row in checks_df.collect())
