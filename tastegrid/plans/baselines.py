"""Jobs that evaluate baseline predictors, which a trained model should outperform."""

from pyspark.sql import DataFrame, SparkSession

from tastegrid.model import PAIR_KEYS
from tastegrid.operators.baselines import mean_predictor_errors, untrained_error
from tastegrid.operators.scoring import take_ordered, predict_untrained
from tastegrid.operators.split import holdout_rows, with_random_split
from tastegrid.plans.registry import job
from tastegrid.settings import BASELINE_RANK, DEFAULT_SEED, TRAIN_FRACTION
from tastegrid.sources.tables import Tables

PREVIEW_ROWS = 10


@job
def random_baseline_mse(
    spark: SparkSession,
    data_dir: str,
    train_share: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
    rating_file: str | None = None,
) -> DataFrame:
    """Split the rating file, and compute the test MSE of random rank-20 factors."""
    ratings = Tables(spark, data_dir).rating_file(rating_file).ratings
    return untrained_error(with_random_split(ratings, train_share, seed), seed=seed)


@job
def prediction_preview(
    spark: SparkSession,
    data_dir: str,
    train_share: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the random baseline's predictions for the first ten test rows, as a sanity check."""
    test_pairs = holdout_rows(
        Tables(spark, data_dir).ratings(), train_share, seed
    ).select(*PAIR_KEYS)
    return predict_untrained(
        take_ordered(test_pairs, PREVIEW_ROWS), BASELINE_RANK, seed
    )


@job
def mean_baselines(
    spark: SparkSession,
    data_dir: str,
    train_share: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the test MSE of the global, user and movie mean baselines."""
    return mean_predictor_errors(
        with_random_split(Tables(spark, data_dir).ratings(), train_share, seed)
    )
