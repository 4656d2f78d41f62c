"""Helpers for creating a Spark session and running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")
R = TypeVar("R")

MAX_CONCURRENT_JOBS = 4

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Shuffle files from completed iterations are cleaned up only after garbage collection.
    "spark.cleaner.periodicGC.interval": "5min",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a session with the package's defaults. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("tastegrid").config(
        map=SESSION_DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value for queries started within the block."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], R]) -> list[R]:
    """Run independent jobs in a thread pool, so that one job's straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [_submit(pool, spark, job) for job in jobs]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, job: Callable[[T], R], inputs: Iterable[T]
) -> list[R]:
    """Run a job on each input concurrently, and return the results in input order."""
    return run_concurrently(spark, *(partial(job, value) for value in inputs))


def prefetch(spark: SparkSession, results: Iterator[R]) -> Iterator[R]:
    """Prefetch the next result in the background while the caller processes the current one."""
    with ThreadPoolExecutor(1) as pool:
        current = next(results, None)
        while current is not None:
            next_future = _submit(pool, spark, lambda: next(results, None))
            yield current
            current = next_future.result()


def _submit(
    pool: ThreadPoolExecutor, spark: SparkSession, job: Callable[[], R]
) -> Future[R]:
    """Submit a job to the thread pool, propagating the caller's Spark job group and scratch scope."""
    return pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
