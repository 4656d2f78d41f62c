"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from tastegrid.plans import baselines, evaluating, exploring, recommending
from tests.support import physical_plan

RELATIONAL_JOBS = [
    exploring.activity_distribution,
    exploring.approx_monthly_profile,
    exploring.matrix_cells,
    exploring.random_factors,
    baselines.mean_baselines,
    baselines.prediction_preview,
    evaluating.factor_model_mse,
    evaluating.factor_store_audit,
    evaluating.joined_prediction_mse,
    evaluating.objective_gradient,
]
SEARCH_JOBS = [
    recommending.approx_top_items,
    recommending.recommend_top_users,
    recommending.similar_items,
    recommending.approx_similar_users,
]


@pytest.mark.parametrize("job", RELATIONAL_JOBS)
def test_relational_jobs_avoid_python_udfs_and_push_down_filters(spark, awkward, job):
    plan = physical_plan(job(spark, awkward.path))
    assert not re.search("Python|Arrow|Pandas", plan)
    assert "GreaterThan(user_id,0)" in plan


@pytest.mark.parametrize("job", RELATIONAL_JOBS + SEARCH_JOBS)
def test_jobs_avoid_cartesian_and_nested_loop_joins(spark, awkward, job):
    assert not re.search(
        "Cartesian|NestedLoop", physical_plan(job(spark, awkward.path))
    )


def test_scoring_prunes_columns_and_does_not_shuffle_ratings(spark, sample):
    plan = physical_plan(evaluating.factor_model_mse(spark, sample.path))
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint,rating:double>" in plan
    assert "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "job",
    [
        exploring.activity_distribution,
        exploring.approx_monthly_profile,
        baselines.mean_baselines,
    ],
)
def test_summaries_scan_the_ratings_once(spark, sample, job):
    assert physical_plan(job(spark, sample.path)).count("FileScan") == 1
