"""Random and time-based train/test splits of ratings."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    shiftright,
    when,
)

from tastegrid.functions.draws import hash_uniform
from tastegrid.functions.ratings import epoch_micros, timestamp_literal_from_micros
from tastegrid.model import PAIR_KEYS, SIDES, Side
from tastegrid.operators.joins import Lookup, join_lookups
from tastegrid.session import map_concurrently
from tastegrid.settings import DEFAULT_SEED, TRAIN_FRACTION
from tastegrid.sources.scratch import materialize

TRAIN = "train"
TEST = "test"
QUANTILE_BITS_PER_PASS = 16


def is_train() -> Column:
    return col("split") == TRAIN


def is_test() -> Column:
    return col("split") == TEST


def split_random_value(seed: int) -> Column:
    """Hash each user-item pair to a uniform value in [0, 1) that determines its assignment in any random split."""
    return hash_uniform("split", seed, *PAIR_KEYS)


def with_random_split(
    ratings: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `split` without a shuffle. Duplicate pairs share a split, so no test pair leaks into training."""
    return _with_split(ratings, split_random_value(seed) < train_fraction)


def training_rows(
    ratings: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the training set of the random split."""
    return (
        with_random_split(ratings, train_fraction, seed)
        .filter(is_train())
        .drop("split")
    )


def holdout_rows(
    ratings: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the test set of the random split."""
    return (
        with_random_split(ratings, train_fraction, seed).filter(is_test()).drop("split")
    )


def with_fold(ratings: DataFrame, n_folds: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add a zero-based cross-validation `fold`. Duplicate pairs share a fold."""
    return ratings.withColumn(
        "fold", floor(n_folds * split_random_value(seed)).cast("int")
    )


def with_time_split(
    ratings: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Add `split`, assigning ratings at or before the `train_fraction` quantile of `rated_at` to training.

    Ratings without a timestamp are dropped.
    """
    timestamped_df = ratings.filter(col("rated_at").isNotNull())
    cutoff = exact_quantile(timestamped_df, epoch_micros("rated_at"), train_fraction)
    return _with_split(
        timestamped_df, col("rated_at") <= timestamp_literal_from_micros(cutoff or 0)
    )


def _with_split(ratings: DataFrame, train_condition: Column) -> DataFrame:
    return ratings.withColumn("split", when(train_condition, TRAIN).otherwise(TEST))


def exact_quantile(df: DataFrame, value: Column, fraction: float) -> int | None:
    """Return the smallest BIGINT `value` with at least `fraction` of the rows at or below it, or None if `df` is empty.

    Uses radix selection: each pass counts rows by the next 16 bits and narrows to the bucket containing
    the quantile. This avoids sorting the data, and no pass collects more than 65,536 counts.
    """
    remaining_df = df.select(value.alias("value"))
    target_rank = None
    prefix = None
    for shift in reversed(range(0, 64, QUANTILE_BITS_PER_PASS)):
        bucket = shiftright("value", shift)
        counts = sorted(remaining_df.groupBy(bucket).count().collect())
        if not counts:
            return None
        if target_rank is None:
            target_rank = math.ceil(Fraction(str(fraction)) * sum(n for _, n in counts))
        for prefix, n in counts:
            if target_rank <= n:
                break
            target_rank -= n
        remaining_df = remaining_df.filter(bucket == prefix)
    return prefix


def compute_split_coverage(ratings: DataFrame) -> DataFrame:
    """Return each split's size and its counts of cold-start rows, whose user or item is absent from training."""
    pairs_df = materialize(ratings.select(*PAIR_KEYS, "split"))

    def build_cold_start_lookup(side: Side) -> Lookup:
        flag_col = f"cold_{side.name}"
        ids_df = pairs_df.groupBy(side.key).agg(bool_and(is_test()).alias(flag_col))
        return Lookup.computed(ids_df.filter(flag_col), side.key)

    flagged_df = join_lookups(
        pairs_df,
        map_concurrently(pairs_df.sparkSession, build_cold_start_lookup, SIDES),
        "left",
    )
    return flagged_df.groupBy("split").agg(
        count("*").alias("n_ratings"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("item_id").alias("n_items"),
        count("cold_user").alias("n_cold_user"),
        count("cold_item").alias("n_cold_item"),
        count_if(coalesce("cold_user", "cold_item").isNull()).alias("n_scorable"),
    )
