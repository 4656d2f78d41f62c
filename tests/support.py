"""Helpers for reading test data without Spark and comparing results."""

import math
import threading
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cached_property
from itertools import count
from unittest.mock import patch

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tastegrid.model import SIDES, FactorModel, Factors
from tastegrid.operators.frames import summary_table
from tastegrid.plans import common_sql, loading_sql
from tastegrid.sources.paths import HadoopPath
from tastegrid.sources.tables import SCHEMAS

RATING_SCHEMA = "user_id BIGINT, item_id BIGINT, rating DOUBLE"

Rating = tuple[int, int, float]
Vectors = Mapping[int, Sequence[float]]


class DataSet:
    """A directory of Parquet input tables exposed as DuckDB views."""

    def __init__(self, path: str):
        self.path = path
        self.database = duckdb.connect()
        for name in SCHEMAS:
            self.database.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{path}/{name}.parquet'"
            )

    def query(self, sql: str) -> list[tuple]:
        return self.database.sql(sql).fetchall()

    @cached_property
    def ratings(self) -> list[Rating]:
        return self.query(
            f"WITH {common_sql.VALID_RATINGS_CTE} SELECT user_id, item_id, rating FROM used"
        )

    @cached_property
    def file_ratings(self) -> list[Rating]:
        return self.query(loading_sql.VALID_LINES)

    @cached_property
    def events(self) -> list[Rating]:
        return self.query(
            f"WITH {common_sql.EVENTS_CTE} SELECT user_id, item_id, rating FROM used_events "
            "ORDER BY received_at, event_id"
        )

    @cached_property
    def users(self) -> Vectors:
        return dict(self.query(f"WITH {common_sql.MODEL_CTE} SELECT * FROM users"))

    @cached_property
    def items(self) -> Vectors:
        return dict(self.query(f"WITH {common_sql.MODEL_CTE} SELECT * FROM items"))


def make_ratings_df(spark: SparkSession, ratings: Iterable[Rating]) -> DataFrame:
    return summary_table(spark, ratings, RATING_SCHEMA)


def make_model(spark: SparkSession, users: Vectors, items: Vectors) -> FactorModel:
    rank = len(next(iter(items.values())))
    return FactorModel(
        *(
            Factors(
                side,
                summary_table(spark, vectors.items(), SCHEMAS[side.table_name]),
                rank,
                len(vectors),
            )
            for side, vectors in zip(SIDES, (users, items))
        )
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*df.toArrow().to_pydict().values()))


def collect_vectors(components_df: DataFrame) -> tuple[Vectors, Vectors]:
    """Collect (side, id, k, value) rows into user and item vectors."""
    vectors_by_side = {"user": {}, "item": {}}
    for side, key, k, value in sorted(collect_rows(components_df)):
        vector = vectors_by_side[side].setdefault(key, [])
        assert k == len(vector)
        vector.append(value)
    return vectors_by_side["user"], vectors_by_side["item"]


def assert_same_rows(
    result: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, comparing floats with a relative tolerance of 1e-9."""
    actual = sorted(
        collect_rows(result) if isinstance(result, DataFrame) else result, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        assert _close(row, expected_row), f"{row} != {expected_row}"


def assert_same_vectors(
    components_df: DataFrame, users: Vectors, items: Vectors
) -> None:
    for actual, expected in zip(collect_vectors(components_df), (users, items)):
        assert actual.keys() == expected.keys()
        np.testing.assert_allclose(
            list(actual.values()), [expected[key] for key in actual], rtol=0, atol=1e-10
        )


def assert_matches_sql(df: DataFrame, dataset: DataSet, sql: str) -> None:
    expected = dataset.database.sql(sql)
    assert df.dtypes == [
        (name, _spark_type(str(dtype)))
        for name, dtype in zip(expected.columns, expected.types)
    ]
    assert_same_rows(df, expected.fetchall())


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(
    spark: SparkSession, overrides: Mapping[str, str]
) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stop_before_commit(nth: int = 1, path_filter: str = "") -> Iterator[None]:
    """Fail the nth commit to a store whose path contains `path_filter`, leaving its data written but no manifest."""
    original_rename = HadoopPath.rename
    call_counter = count(1)

    def failing_rename(source: HadoopPath, target: HadoopPath) -> None:
        if path_filter in str(target) and next(call_counter) == nth:
            raise SimulatedCrash
        original_rename(source, target)

    with patch.object(HadoopPath, "rename", failing_rename):
        yield


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by unregistering all shuffle output once during each job.

    Asserts that at least one stage failed, to confirm that the injected fault took effect.
    """
    sc = spark.sparkContext
    stop_event = threading.Event()
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()
    status_tracker = sc.statusTracker()

    def drop_shuffle_output() -> set[int]:
        affected_job_ids = set()
        while not stop_event.wait(0.005):
            if new_job_ids := set(status_tracker.getActiveJobsIds()) - affected_job_ids:
                map_output_tracker.removeOutputsOnExecutor("driver")
                affected_job_ids |= new_job_ids
        return affected_job_ids

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_output)
        try:
            yield
        finally:
            stop_event.set()
    status_store = sc._jsc.sc().statusStore()
    assert any(status_store.job(job_id).numFailedStages() for job_id in future.result())


@contextmanager
def measured_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of each Spark stage that ran in the block."""
    sc = spark.sparkContext
    stages = []
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    status_tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in status_tracker.getJobIdsForGroup(job_group)
        for stage_id in status_tracker.getJobInfo(job_id).stageIds
    }
    executed_ids = (
        stage_id
        for stage_id in sorted(stage_ids)
        if (info := status_tracker.getStageInfo(stage_id)) and info.numCompletedTasks
    )
    stages.extend(map(status_store.lastStageAttempt, executed_ids))
    assert stages


def _spark_type(duckdb_type: str) -> str:
    if duckdb_type.endswith("[]"):
        return f"array<{_spark_type(duckdb_type[:-2])}>"
    type_mapping = {
        "HUGEINT": "bigint",
        "INTEGER": "int",
        "TIMESTAMP": "timestamp_ntz",
        "VARCHAR": "string",
    }
    return type_mapping.get(duckdb_type, duckdb_type.lower())


def _sort_key(row: tuple) -> tuple:
    return (
        [str(value) for value in row if not isinstance(value, float)],
        [value for value in row if isinstance(value, float)],
    )


def _close(actual: object, expected: object) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(map(_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-10)
    return actual == expected
