"""Check that every job expressible in SQL matches its reference query."""

import pytest

from tastegrid.plans import (
    backfills,
    backfills_sql,
    baselines,
    baselines_sql,
    evaluating,
    evaluating_sql,
    exploring,
    exploring_sql,
    loading,
    loading_sql,
)
from tests.support import assert_matches_sql

REFERENCE_QUERIES = {
    loading.ratings_ingest: loading_sql.VALID_LINES,
    loading.ratings_file_validation: loading_sql.LINES_PER_VERDICT,
    loading.ratings_file_profile: loading_sql.FILE_PROFILE,
    loading.ratings_upsert: loading_sql.CURRENT_RATINGS,
    exploring.ratings_profile: exploring_sql.HISTORY_PROFILE,
    exploring.activity_distribution: exploring_sql.ACTIVITY_HISTOGRAM,
    exploring.repeated_pairs: exploring_sql.DUPLICATE_PAIRS,
    exploring.ratings_split: exploring_sql.RANDOM_SPLIT,
    exploring.split_coverage: exploring_sql.SPLIT_COVERAGE,
    exploring.matrix_cells: exploring_sql.MATRIX_CELLS,
    exploring.matrix_shape: exploring_sql.TRAINING_MATRIX_SHAPE,
    exploring.matrix_sparse_rows: exploring_sql.SPARSE_ROWS,
    exploring.random_factors: exploring_sql.INITIAL_COMPONENTS,
    baselines.random_baseline_mse: baselines_sql.UNTRAINED_ERROR,
    baselines.prediction_preview: baselines_sql.FIRST_UNTRAINED_PREDICTIONS,
    baselines.mean_baselines: baselines_sql.MEAN_PREDICTOR_ERRORS,
    evaluating.factor_store_audit: evaluating_sql.VECTOR_AUDIT,
    evaluating.factor_predictions: evaluating_sql.REQUESTS_WITH_STATUS,
    evaluating.factor_model_mse: evaluating_sql.MODEL_ERROR,
    evaluating.error_by_item: evaluating_sql.ERROR_PER_ITEM,
    evaluating.error_by_user_activity: evaluating_sql.ERROR_PER_ACTIVITY_BAND,
    evaluating.prediction_calibration: evaluating_sql.ERROR_PER_HALF_STAR,
    evaluating.regularized_objective: evaluating_sql.REGULARISED_LOSS,
    evaluating.objective_gradient: evaluating_sql.LOSS_GRADIENT,
    evaluating.joined_prediction_mse: evaluating_sql.SERVED_PREDICTION_ERROR,
    backfills.stream_ratings_ingest: loading_sql.VALID_LINES,
    backfills.stream_matrix_cells: backfills_sql.CELLS_WITH_EVENTS,
    backfills.stream_ratings_profile: backfills_sql.EVENT_PROFILE,
    backfills.stream_daily_mse: backfills_sql.DAILY_ERROR,
    backfills.stream_prediction_feedback: backfills_sql.MATCHED_FEEDBACK,
    backfills.stream_score_requests: backfills_sql.SCORED_REQUESTS,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", REFERENCE_QUERIES, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_result_matches_sql(spark, data, job):
    assert_matches_sql(job(spark, data.path), data, REFERENCE_QUERIES[job])


@parametrize_jobs
def test_result_matches_sql_on_empty_tables(spark, empty, job):
    assert_matches_sql(job(spark, empty.path), empty, REFERENCE_QUERIES[job])
