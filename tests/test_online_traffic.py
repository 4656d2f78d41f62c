"""Check that online training rounds transfer only the vectors shared between slices."""

import numpy as np
from pyspark.sql.functions import col, spark_partition_id

from tastegrid.operators.frames import summary_table
from tastegrid.sources.scratch import Buckets, materialize
from tastegrid.training.online_sgd import apply_events
from tests import brute_force as slow
from tests.support import (
    assert_same_vectors,
    measured_stages,
    make_model,
    physical_plan,
)


def test_single_slice_users_are_not_shuffled_between_rounds(spark):
    rng = np.random.default_rng(8)
    ratings = [
        (1 + n // 2, int(rng.integers(1, 20)), float(rng.integers(1, 6)))
        for n in range(6000)
    ]
    schema = "event_id BIGINT, received_at BIGINT, user_id BIGINT, item_id BIGINT, rating DOUBLE"
    events = summary_table(
        spark, [(n, n, *row) for n, row in enumerate(ratings)], schema
    )
    initial_factors = slow.untrained(ratings)
    model = make_model(spark, *initial_factors)
    with measured_stages(spark) as stages:
        updated = apply_events(events, model.vectors(), max_slice_events=2000)
    assert sum(
        stage.shuffleWriteBytes() + stage.outputBytes() for stage in stages
    ) < 400 * len(ratings)
    *_, last_write_stage = (stage for stage in stages if stage.outputBytes())
    assert (last_write_stage.numTasks(), last_write_stage.shuffleReadRecords()) == (
        4,
        0,
    )
    assert_same_vectors(
        model.with_vectors(updated).components(),
        *slow.sequential_sgd(ratings, *initial_factors)
    )


def test_each_bucket_holds_one_group_and_leaves_no_catalog_entry(spark):
    buckets = Buckets(spark, "group", 7)
    bucketed_df = materialize(
        buckets.assign(spark.range(70), col("id")), buckets=buckets
    )
    partition_sizes = (
        bucketed_df.groupBy("group").count().select(spark_partition_id(), "count")
    )
    assert "Exchange" not in physical_plan(partition_sizes)
    assert dict(partition_sizes.collect()) == dict.fromkeys(range(7), 10)
    assert not spark.catalog.listTables(pattern="scratch*")
