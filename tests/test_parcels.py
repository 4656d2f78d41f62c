"""Tests for shuffling pairs to their tasks in packed batches."""

import numpy as np
import pyarrow as pa
import pytest
from tastegrid.operators.partitioning import map_groups
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize("n_groups", [5, 1_000_000], ids=["parcels", "single rows"])
def test_map_groups_preserves_all_rows(spark, n_groups):
    df = spark.range(300).selectExpr(
        "int(id % 5) AS part", "xxhash64(id) AS id", "id / 7 AS x", "id > 9 AS late"
    )
    result = map_groups(
        df,
        "part",
        n_groups,
        lambda rows: rows,
        "part INT, id BIGINT, x DOUBLE, late BOOLEAN",
    )
    assert_same_rows(result, collect_rows(df))
