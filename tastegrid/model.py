"""Matrix factorization model: a vector p per user and q per item, whose dot product predicts the rating."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, posexplode_outer, struct

from tastegrid.functions.draws import hash_uniform_vector
from tastegrid.functions.vectors import is_valid_vector
from tastegrid.operators.joins import Lookup
from tastegrid.operators.partitioning import spread
from tastegrid.session import map_concurrently
from tastegrid.sources.scratch import materialize


@dataclass(frozen=True)
class Side:
    """One side of the model (users or items), with the names of its id and vector columns."""

    name: str
    key: str
    vector: str

    @property
    def table_name(self) -> str:
        return f"{self.name}_factors"

    @property
    def other(self) -> Side:
        return ITEM if self == USER else USER

    def starting_vector(self, id_column: str, rank: int, seed: int) -> Column:
        """Return the initial vector for any id. It is deterministic, so it can be recomputed at any time."""
        return hash_uniform_vector(self.vector.upper(), seed, id_column, rank)


USER = Side("user", "user_id", "p")
ITEM = Side("item", "item_id", "q")
SIDES = (USER, ITEM)
PAIR_KEYS = ("user_id", "item_id")
VECTOR_SCHEMA = "side STRING, id BIGINT, features ARRAY<DOUBLE>"


@dataclass(frozen=True)
class Factors:
    """One side's factor table: a unique `id` and a `features` vector of exactly `rank` finite values.

    `max_rows` is an upper bound on the table size, taken from a row count. It determines whether the
    table can be broadcast and how many chunks it is split into.
    """

    side: Side
    table: DataFrame
    rank: int
    max_rows: int

    @classmethod
    def sound(cls, side: Side, stored_df: DataFrame, rank: int) -> Factors:
        """Build factors from the valid vectors of a stored table. Invalid vectors are treated as missing."""
        return cls(
            side,
            stored_df.filter(is_valid_vector("features", rank)),
            rank,
            stored_df.count(),
        )

    @classmethod
    def computed(cls, side: Side, df: DataFrame, rank: int) -> Factors:
        """Materialize and count vectors that are expensive to recompute."""
        materialized_df = materialize(df.select("id", "features"))
        return cls(side, materialized_df, rank, materialized_df.count())

    def with_table(self, df: DataFrame, rank: int | None = None) -> Factors:
        """Return a copy with new vectors for the same ids or a subset of them."""
        return replace(self, table=df.select("id", "features"), rank=rank or self.rank)

    def vector_lookup(self) -> Lookup:
        """Return a lookup for joining the vector, as `p` or `q`, on this side's id."""
        lookup_df = self.table.selectExpr(
            f"id AS {self.side.key}", f"features AS {self.side.vector}"
        )
        return Lookup(
            lookup_df, self.side.key, self.max_rows, payload_bytes=8 * self.rank
        )

    def id_lookup(self) -> Lookup:
        """Return a lookup of the ids that have a vector, for semi and anti joins."""
        return Lookup(
            self.table.selectExpr(f"id AS {self.side.key}"),
            self.side.key,
            self.max_rows,
        )


class FactorModel(NamedTuple):
    """User and item factors of the same rank, without bias terms."""

    users: Factors
    items: Factors

    @classmethod
    def untrained(cls, pairs_df: DataFrame, rank: int, seed: int) -> FactorModel:
        """Create a model with initial vectors for every user and item in `pairs_df`."""

        def init_factors(side: Side) -> Factors:
            return Factors.computed(
                side, initialize_vectors(pairs_df, side, rank, seed), rank
            )

        return cls(*map_concurrently(pairs_df.sparkSession, init_factors, SIDES))

    @classmethod
    def undrawn(cls, pairs_df: DataFrame, rank: int, seed: int) -> FactorModel:
        """Like `untrained`, but materialize only the ids. Vectors are generated lazily on each read."""

        def init_lazy_factors(side: Side) -> Factors:
            ids_df = materialize(pairs_df.select(col(side.key).alias("id")).distinct())
            return Factors(
                side,
                ids_df.withColumn("features", side.starting_vector("id", rank, seed)),
                rank,
                ids_df.count(),
            )

        return cls(*map_concurrently(pairs_df.sparkSession, init_lazy_factors, SIDES))

    @property
    def rank(self) -> int:
        return self.users.rank

    def vectors(self) -> DataFrame:
        """Union the user and item factors into one DataFrame: side, id, features."""
        return union_sides(self.users.table, self.items.table)

    def with_vectors(self, vectors_df: DataFrame) -> FactorModel:
        """Rebuild the model from a DataFrame in the `vectors` format, with the same ids or a subset of them."""
        return FactorModel(
            *(
                factors.with_table(vectors_df.filter(col("side") == factors.side.name))
                for factors in self
            )
        )

    def needed_for(self, pairs_df: DataFrame) -> FactorModel:
        """Prune factor tables too large to broadcast to a small batch's ids, so scoring shuffles no large table."""

        def prune_factors(factors: Factors) -> Factors:
            if factors.vector_lookup().fits_broadcast():
                return factors
            ids_df = pairs_df.select(col(factors.side.key).alias("id")).distinct()
            return Factors.computed(
                factors.side,
                factors.table.join(ids_df, "id", "left_semi"),
                factors.rank,
            )

        return FactorModel(*map(prune_factors, self))

    def components(self) -> DataFrame:
        """Return one row per vector component: side, id, k, value."""
        return explode_components(self.vectors())


def initialize_vectors(
    pairs_df: DataFrame, side: Side, rank: int, seed: int
) -> DataFrame:
    """Generate the initial vector for each distinct id of one side."""
    ids_df = spread(pairs_df.select(col(side.key).alias("id")).distinct(), "id")
    return ids_df.withColumn("features", side.starting_vector("id", rank, seed))


def union_sides(users_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Union user and item DataFrames with the same columns, prepending a `side` column."""
    return users_df.select(lit(USER.name).alias("side"), "*").unionByName(
        items_df.select(lit(ITEM.name).alias("side"), "*")
    )


def explode_side_ids() -> Column:
    """Return a generator column that explodes each user-item pair into two rows of `side` and `id`."""
    id_structs = (
        struct(lit(side.name).alias("side"), col(side.key).alias("id"))
        for side in SIDES
    )
    return inline(array(*id_structs))


def explode_components(
    df: DataFrame, vector_column: str = "features", value_column: str = "value"
) -> DataFrame:
    """Explode a vector column into one row per component, with its index in `k` and its value in `value_column`."""
    # Use posexplode_outer so that Catalyst does not recompute the vector in an inferred filter.
    component = posexplode_outer(vector_column).alias("k", value_column)
    return df.select(
        *(component if name == vector_column else name for name in df.columns)
    )
