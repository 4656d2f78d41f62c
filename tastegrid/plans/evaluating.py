"""Scoring and evaluation jobs for the stored model."""

from pyspark.sql import DataFrame, SparkSession

from tastegrid.model import PAIR_KEYS, explode_components
from tastegrid.operators import metrics, objective
from tastegrid.operators.audit import audit_factors
from tastegrid.operators.scoring import predict_known, predict_with_status
from tastegrid.plans.registry import job
from tastegrid.settings import DEFAULT_RANK, DEFAULT_SEED, SgdSettings
from tastegrid.sources.tables import Tables

ERROR_PERCENTILES = (25, 50, 75, 90, 95, 99)
SAMPLE_FRACTION = 0.1


@job
def factor_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored model's missing, invalid and unused vectors, and the affected ratings per status."""
    tables = Tables(spark, data_dir)
    return audit_factors(
        tables.ratings(),
        tables.raw("user_factors"),
        tables.raw("item_factors"),
        DEFAULT_RANK,
    )


@job
def factor_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every score request with a prediction, or a status explaining why it could not be scored."""
    tables = Tables(spark, data_dir)
    return predict_with_status(
        tables.raw("score_requests").select("request_id", *PAIR_KEYS), tables.model()
    )


@job
def factor_model_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's mean squared error and the number of ratings it can score."""
    return metrics.overall_error(_score_ratings_with_status(spark, data_dir))


@job
def sampled_model_mse(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate the stored model's MSE and its standard error from a 10% random sample of the ratings."""
    tables = Tables(spark, data_dir)
    return metrics.error_estimate(
        predict_known(tables.ratings().sample(SAMPLE_FRACTION, seed), tables.model())
    )


@job
def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the stored model's absolute error, exposing tail errors that the mean hides."""
    return metrics.error_quantiles(
        _score_known_ratings(spark, data_dir), ERROR_PERCENTILES
    )


@job
def error_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each movie's mean rating alongside the stored model's mean prediction and MSE."""
    return metrics.error_per_item(_score_known_ratings(spark, data_dir))


@job
def error_by_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored model's coverage and MSE across user activity bands."""
    return metrics.error_per_activity_band(_score_ratings_with_status(spark, data_dir))


@job
def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual ratings per half-star prediction bin, including out-of-range bins."""
    return metrics.error_per_half_star(_score_known_ratings(spark, data_dir))


@job
def regularized_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the regularised training loss of the stored model."""
    tables = Tables(spark, data_dir)
    return objective.compute_loss(
        tables.ratings(), tables.model(), SgdSettings.penalty_weight
    )


@job
def objective_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gradient of the regularised loss for each component of the stored model's vectors."""
    tables = Tables(spark, data_dir)
    gradients = objective.compute_gradients(
        tables.ratings(), tables.model(), SgdSettings.penalty_weight
    )
    return explode_components(gradients, "gradient", "gradient")


@job
def joined_prediction_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the ratings to the served predictions on user and movie, and report each model's MSE."""
    tables = Tables(spark, data_dir)
    return metrics.matched_error(
        tables.ratings(), tables.served_predictions(), "model_tag"
    )


def _score_known_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return predict_known(tables.ratings(), tables.model())


def _score_ratings_with_status(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return predict_with_status(tables.ratings(), tables.model())
