"""Sharded passes over the ratings, for trainers that do not depend on update order.

User-item pairs are hash-partitioned by user into shards of bounded size, packed once, and materialized
in buckets ("bundles") of a few shards. A pass is a single cogroup: each bundle receives the vectors for
its ids and runs a step on each of its shards, with all bundles running in parallel.

Most users belong to one shard, which updates their vectors locally and saves them in its own bucket.
Items are shared across shards, as are hot users with too many pairs for one. For these, shards emit partial
sums, which Spark aggregates by id into the new vector and routes back. Each id therefore costs one shuffled
row per bundle regardless of its rating count, and neither ratings nor shard-local users are shuffled again.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, when, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tastegrid.errors import DivergenceError
from tastegrid.functions.vectors import build_vector_expr
from tastegrid.kernels.arrays import unpack_vectors
from tastegrid.kernels.shards import RESULT_SCHEMA, Step, pack_shard, run_step
from tastegrid.kernels.steps import stay
from tastegrid.model import (
    PAIR_KEYS,
    SIDES,
    VECTOR_SCHEMA,
    FactorModel,
    Factors,
    union_sides,
)
from tastegrid.operators.joins import Lookup, join_lookups
from tastegrid.operators.matrix import materialize_pair_moments
from tastegrid.operators.partitioning import map_groups, choose_partition_count
from tastegrid.session import run_concurrently
from tastegrid.sources.scratch import Buckets, RollingTable, materialize

MIN_SHARD_PAIRS = 8_000
MAX_SHARD_PAIRS = 500_000
MAX_BUNDLE_SHARDS = 10
MAX_USER_SHARD_FRACTION = 0.25
SHARD_SCHEMA = "shard INT, n_own_users BIGINT, pairs BINARY, plan BINARY"
PASS_SCHEMA = (
    from_arrow_schema(RESULT_SCHEMA).add("shard", "integer").add("bundle", "integer")
)


class Loss(NamedTuple):
    """Loss terms over all ratings: count, sum of squared errors and sum of squared vector norms."""

    n_ratings: int
    sse: float
    norms: float

    @property
    def mse(self) -> float | None:
        return self.sse / self.n_ratings if self.n_ratings else None

    def objective(self, penalty_weight: float) -> float | None:
        return self.sse + penalty_weight * self.norms if self.n_ratings else None


class TrainingPass(NamedTuple):
    """A step, its number of partial sums per id, and the expression for a shared vector from aggregated `sums`."""

    step: Step
    n_sums: int
    merged: Column


class Shards:
    """Ratings, or their `materialize_pair_moments` output, partitioned into packed shards.

    The shard count depends only on the data, never on the cluster. Shard count and shard size grow
    together until shards reach the per-task size limit.
    """

    def __init__(
        self,
        ratings: DataFrame,
        with_plans: bool = False,
        max_shard_pairs: int = MAX_SHARD_PAIRS,
        with_folds: bool = False,
    ):
        """`with_plans` precomputes each shard's update order, for steps that process one rating at a time.

        `with_folds` keeps each pair's zero-based `fold`, so that a fit can hold one fold out.
        """
        spark = ratings.sparkSession
        self.pairs = (
            materialize_pair_moments(ratings, "fold")
            if with_folds
            else materialize_pair_moments(ratings)
        )
        self.n_pairs = self.pairs.count()
        self.n_shards = 1 + max(
            1,
            math.isqrt(self.n_pairs // MIN_SHARD_PAIRS),
            self.n_pairs // max_shard_pairs,
        )
        shard_size = max(
            self.n_pairs // self.n_shards, min(MIN_SHARD_PAIRS, max_shard_pairs)
        )
        hot_users = _find_hot_users(self.pairs, MAX_USER_SHARD_FRACTION * shard_size)
        self._n_shared_users = hot_users.max_rows
        self.has_shared_users = hot_users.max_rows > 0
        shard = when(col("busy"), self.shard_of(*PAIR_KEYS)).otherwise(
            self.shard_of("user_id")
        )
        sharded = (
            join_lookups(self.pairs, [hot_users], "left")
            .fillna(False)
            .withColumn("shard", shard)
        )
        packed = map_groups(
            sharded,
            "shard",
            self.n_shards,
            lambda rows: pack_shard(rows, with_plans),
            SHARD_SCHEMA,
        )
        routes = union_sides(
            sharded.where("busy").selectExpr("user_id AS id", "shard"),
            sharded.selectExpr("item_id AS id", "shard"),
        )
        self.bundles = bundles = Buckets(
            spark,
            "bundle",
            choose_partition_count(spark, self.n_shards, 1, MAX_BUNDLE_SHARDS),
        )
        self.packed, self.routes = run_concurrently(
            spark,
            lambda: materialize(bundles.assign(packed, col("shard")), buckets=bundles),
            lambda: materialize(
                bundles.assign(routes, col("shard")).drop("shard").distinct()
            ),
        )

    def count_users(self) -> int:
        return self._n_shared_users + (
            self.packed.agg(F.sum("n_own_users")).first()[0] or 0
        )

    def sent(
        self, shared_vectors: DataFrame, at_home: DataFrame | None = None
    ) -> DataFrame:
        """Route (side, id, features) rows to their bundles as the input to a pass.

        Each bundle receives the `shared_vectors` for its ids. Shard-local users (`at_home`) go to their own shard.
        """
        routed_df = shared_vectors.join(self.routes, ["side", "id"]).withColumn(
            "shard", lit(None).cast("int")
        )
        if at_home is not None:
            local_users = at_home.withColumn("shard", self.shard_of("id"))
            routed_df = routed_df.unionByName(
                self.bundles.assign(local_users, col("shard"))
            )
        return self.bundles.gather(
            routed_df.withColumn("vectors", lit(None).cast("binary"))
        )

    def shard_of(self, *key_cols: str) -> Column:
        return pmod(xxhash64(*key_cols), lit(self.n_shards)).cast("int")


class ShardedTraining:
    """Holds a training run's vectors between passes. Call `run` any number of times, then `finish`."""

    def __init__(self, shards: Shards, rank: int, start: DataFrame):
        """Route the initial (side, id, features) rows to the shards that need them. Other ids start at zero."""
        self._shards = shards
        self.rank = rank
        self._state = RollingTable()
        shared_vectors = (
            start if shards.has_shared_users else start.where("side = 'item'")
        )
        self._inputs = shards.sent(shared_vectors, at_home=start.where("side = 'user'"))

    def run(self, training_pass: TrainingPass, error_context: str) -> Loss:
        """Run one pass and return the loss before the update. `error_context` identifies the pass in errors."""
        result_df, loss = self._run_step(training_pass.step, error_context)
        merged_df = (
            result_df.where("kind = 'sums'")
            .groupBy("side", "id")
            .agg(
                build_vector_expr("sum(sums[{k}])", training_pass.n_sums).alias("sums")
            )
            .select("side", "id", training_pass.merged.alias("features"))
        )
        local_state = result_df.where("kind != 'sums'").select(
            "bundle", "shard", "side", "vectors"
        )
        self._inputs = self._shards.sent(merged_df).unionByName(
            local_state, allowMissingColumns=True
        )
        return loss

    def finish(self) -> tuple[FactorModel, Loss]:
        """Return the model, with a vector for every id in the ratings, and its loss."""
        result_df, loss = self._run_step(stay, "in the last pass")
        local_vectors, replicas = (
            result_df.where(col("kind") == kind)
            .select("side", "vectors")
            .mapInArrow(unpack_vectors, VECTOR_SCHEMA)
            for kind in ("own", "copies")
        )
        vectors = materialize(
            local_vectors.unionByName(replicas.dropDuplicates(["side", "id"])), "side"
        )
        tables = {
            side: vectors.where(col("side") == side.name).drop("side") for side in SIDES
        }
        return (
            FactorModel(
                *(
                    Factors(side, table, self.rank, table.count())
                    for side, table in tables.items()
                )
            ),
            loss,
        )

    def _run_step(self, step: Step, error_context: str) -> tuple[DataFrame, Loss]:
        rank = self.rank
        shards = self._shards
        observation = Observation()
        metrics = (
            "coalesce(sum(n_ratings), 0)",
            "sum(sse)",
            "sum(norms)",
            "count_if(NOT finite)",
        )
        step_df = shards.bundles.cogroup(
            self._inputs,
            shards.packed,
            lambda inputs, bundle: run_step(inputs, bundle, rank, step),
            PASS_SCHEMA,
        )
        result_df = self._state.save(
            step_df.observe(observation, *map(expr, metrics)), buckets=shards.bundles
        )
        *loss_terms, n_non_finite = observation.get.values()
        if n_non_finite:
            raise DivergenceError(error_context)
        return result_df, Loss(*loss_terms)


def _find_hot_users(pairs: DataFrame, max_pairs: float) -> Lookup:
    per_user = pairs.groupBy("user_id").agg((count("*") > max_pairs).alias("busy"))
    return Lookup.computed(per_user.where("busy"), "user_id")
