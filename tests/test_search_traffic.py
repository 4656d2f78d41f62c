"""Check that curve search materializes no vectors and is independent of how curves are partitioned."""

import numpy as np

from tastegrid.operators import search
from tests.support import measured_stages, make_model, collect_rows


def test_windows_spanning_curve_segments_return_same_neighbours(spark, monkeypatch):
    points = np.random.default_rng(7).normal(size=(300, 10))
    points[::4] = points[0]
    users = make_model(spark, dict(enumerate(points.tolist())), {1: [0.0] * 10}).users
    with measured_stages(spark) as stages:
        expected = collect_rows(search.search_curves(users, 5, window_size=64))
    assert sum(stage.outputBytes() for stage in stages) == 0
    monkeypatch.setattr(search, "MAX_STRETCH_WINDOWS", 1)
    assert sorted(
        collect_rows(search.search_curves(users, 5, window_size=64))
    ) == sorted(expected)
