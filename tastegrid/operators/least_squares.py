"""Least-squares fitting of one side's factor vectors, with the other side held fixed."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tastegrid.functions.vectors import map_vector_batches, build_vector_expr
from tastegrid.kernels.ridge import n_sums, solve
from tastegrid.model import Factors
from tastegrid.operators.joins import join_lookups


def normal_equations(ratings: DataFrame, fixed_factors: Factors) -> DataFrame:
    """Compute the normal equation `sums` for each `id` of the other side; see `tastegrid.kernels.ridge`.

    The sums have a fixed size and are aggregated map-side, so even an id with a third of all ratings
    is reduced in parallel across all tasks. Ratings without a vector in `fixed_factors` are dropped.
    """
    term_cols = [f"z{k}" for k in range(fixed_factors.rank)]
    components = (
        f"{fixed_factors.side.vector}[{k}] AS {name}"
        for k, name in enumerate(term_cols)
    )
    terms_df = join_lookups(ratings, [fixed_factors.vector_lookup()]).selectExpr(
        f"{fixed_factors.side.other.key} AS id", *components, "rating"
    )
    term_cols.append("rating")
    products = (
        f"sum({left} * {right})"
        for i, left in enumerate(term_cols)
        for right in term_cols[i:]
    )
    return terms_df.groupBy("id").agg(
        expr(f"array(double(count(*)), {', '.join(products)})").alias("sums")
    )


def sum_normal_equations(equations: DataFrame, rank: int) -> DataFrame:
    """Sum the normal equations per id, giving the equations for all of that id's ratings combined."""
    return equations.groupBy("id").agg(
        build_vector_expr("sum(sums[{k}])", n_sums(rank)).alias("sums")
    )


def solve_normal_equations(rank: int, penalty_weight: float) -> Column:
    """Return the vector that solves the normal equations in the `sums` column."""
    return map_vector_batches(
        partial(solve, rank=rank, penalty_weight=penalty_weight), "sums", n_sums(rank)
    )


def with_solution(equations: DataFrame, rank: int, penalty_weight: float) -> DataFrame:
    """Add each id's fitted `features` and `n_ratings`, the number of ratings used in the fit."""
    n_ratings = col("sums")[0].cast("long")
    return equations.withColumns(
        {
            "features": solve_normal_equations(rank, penalty_weight),
            "n_ratings": n_ratings,
        }
    )


def fit_other_side(
    ratings: DataFrame, fixed_factors: Factors, penalty_weight: float
) -> DataFrame:
    """Return id, features and n_ratings for every id with a rating that matches a vector in `fixed_factors`."""
    return with_solution(
        normal_equations(ratings, fixed_factors), fixed_factors.rank, penalty_weight
    ).drop("sums")
