"""Rating prediction with a factor model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from tastegrid.functions.draws import hash_uniform_sql
from tastegrid.functions.vectors import dot
from tastegrid.model import SIDES, FactorModel
from tastegrid.operators.joins import join_lookups
from tastegrid.settings import DEFAULT_SEED


def filter_scorable(pairs: DataFrame, model: FactorModel) -> DataFrame:
    """Return the rows whose user and item both have a vector."""
    return join_lookups(pairs, [factors.id_lookup() for factors in model], "left_semi")


def with_vectors(pairs: DataFrame, model: FactorModel, how: str = "inner") -> DataFrame:
    """Add the user vector `p`, the item vector `q` and their unclipped dot product, `prediction`."""
    joined_df = join_lookups(pairs, [factors.vector_lookup() for factors in model], how)
    return joined_df.withColumn("prediction", dot("p", "q", model.rank))


def predict_known(pairs: DataFrame, model: FactorModel) -> DataFrame:
    """Add `prediction`, dropping the rows whose user or item has no vector."""
    return with_vectors(pairs, model).drop("p", "q")


def predict_with_status(pairs: DataFrame, model: FactorModel) -> DataFrame:
    """Add `status` (scored, no_user, no_item or neither) and `prediction` (null unless scored) to every row."""
    return with_vectors(pairs, model, "left").select(
        *pairs.columns, _prediction_status(), "prediction"
    )


def predict_all(
    pairs: DataFrame, model: FactorModel, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Like `predict_with_status`, but fall back to the initial vector for ids missing from the model."""
    filled_vectors = {
        side.vector: coalesce(
            side.vector, side.starting_vector(side.key, model.rank, seed)
        )
        for side in SIDES
    }
    filled_df = with_vectors(pairs, model, "left").withColumns(
        {"status": _prediction_status(), **filled_vectors}
    )
    return filled_df.select(
        *pairs.columns, "status", dot("p", "q", model.rank).alias("prediction")
    )


def predict_untrained(
    pairs: DataFrame, rank: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `prediction` from the initial vectors, without a join.

    The vectors are generated per row, so this is best suited to small inputs.
    """
    initial_vectors = {
        side.vector: side.starting_vector(side.key, rank, seed) for side in SIDES
    }
    return pairs.withColumns(initial_vectors).select(
        *pairs.columns, dot("p", "q", rank).alias("prediction")
    )


def _prediction_status() -> Column:
    no_user = col("p").isNull()
    no_item = col("q").isNull()
    return (
        when(no_user & no_item, "neither")
        .when(no_user, "no_user")
        .when(no_item, "no_item")
        .otherwise("scored")
        .alias("status")
    )


def take_ordered(df: DataFrame, n: int) -> DataFrame:
    """Return the first `n` rows ordered by all columns, with a one-based row number in `place`."""
    top_n_df = df.orderBy(*df.columns).limit(n)
    collected_df = top_n_df.agg(
        sort_array(collect_list(struct(*df.columns))).alias("rows")
    )
    return collected_df.select(posexplode("rows")).select(
        (col("pos") + 1).alias("place"), "col.*"
    )


def sample_rows(df: DataFrame, n: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample `n` rows uniformly without replacement, independent of input order.

    Each row gets a random exponential arrival time, and the earliest `n` are selected. Exact duplicates
    are indistinguishable, so they are counted and only their first `n` arrival times are generated:
    with c duplicates remaining, the time to the next arrival is exponential with mean 1/c.
    """
    counts_df = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    candidates_df = counts_df.withColumn(
        "nth", explode(sequence(lit(1), least("copies", lit(n))))
    )
    interarrival_sql = f"-log1p(-{hash_uniform_sql('sample', seed, *df.columns, 'turn')}) / (copies - turn + 1)"
    arrival_time = expr(
        f"aggregate(sequence(1, nth), 0D, (elapsed, turn) -> elapsed + {interarrival_sql})"
    )
    return (
        candidates_df.withColumn("finish", arrival_time)
        .orderBy("finish", *df.columns)
        .limit(n)
        .select(*df.columns)
    )
