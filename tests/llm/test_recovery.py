"""Tests that corpus jobs with shuffles return the same rows after repeated loss of shuffle output."""

import pytest

from tastegrid.llm import queries
from tests.llm.support import sorted_rows
from tests.support import losing_shuffle_output

JOBS = (
    queries.embedding_near_dedup,
    queries.substring_dedup,
    queries.minhash_near_dedup,
    queries.sequence_packing,
)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_lost_shuffle_output_is_recomputed(spark, sample, job):
    expected = sorted_rows(job(spark, sample.path))
    with losing_shuffle_output(spark):
        assert sorted_rows(job(spark, sample.path)) == expected
