"""Tests for published tables, upserts and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import raise_error

from tastegrid.errors import StoreError
from tastegrid.model import PAIR_KEYS
from tastegrid.operators.matrix import cell_values
from tastegrid.plans import exploring, loading, loading_sql
from tastegrid.session import map_concurrently
from tastegrid.sources.keyed_table import KeyedTable
from tastegrid.sources.scratch import (
    RollingTable,
    materialize,
    scratch_scope,
    get_shared_root,
)
from tastegrid.sources.store import RETAINED_VERSIONS, TableStore
from tests import brute_force as slow
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    make_ratings_df,
    stop_before_commit,
)


def test_replace_and_append_in_single_commit(spark):
    store = TableStore(spark)
    for start in (0, 2):
        df = spark.range(start, start + 2)
        store.commit(
            replace={"latest": df}, append={"all": df}, properties={"start": start}
        )
    reopened = TableStore(spark, store.root)
    assert_same_rows(reopened.read("latest"), [(2,), (3,)])
    assert_same_rows(reopened.read("all"), [(0,), (1,), (2,), (3,)])
    assert reopened.properties == {"start": 2}
    (superseded,) = reopened.superseded_folders()
    assert_same_rows(spark.read.parquet(superseded), [(0,), (1,)])


def test_failed_write_publishes_no_tables(spark):
    store = TableStore(spark)
    failing_df = spark.range(1).select(
        raise_error("out of space").cast("int").alias("id")
    )
    with pytest.raises(Exception, match="out of space"):
        store.commit(replace={"fine": spark.range(1), "broken": failing_df})
    with pytest.raises(StoreError, match="no published table"):
        TableStore(spark, store.root).read("fine")


def test_stale_writer_cannot_overwrite_commit(spark):
    writer = TableStore(spark)
    stale_writer = TableStore(spark, writer.root)
    writer.commit(properties={"writer": 1})
    with pytest.raises(StoreError, match="Another job"):
        stale_writer.commit(properties={"writer": 2})
    assert TableStore(spark, writer.root).properties == {"writer": 1}


def test_unrelated_files_in_output_dir_are_preserved(spark, awkward, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    exploring.ratings_split(spark, awkward.path, str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"
    store = TableStore(spark, str(tmp_path))
    for name, expected in zip(("train", "test"), slow.split(awkward.ratings)):
        assert_same_rows(
            spark.read.parquet(*store.folders(name)).drop("split"), expected
        )


def test_merges_accumulate_before_and_after_compaction(spark):
    table = KeyedTable(
        TableStore(spark), "cells", PAIR_KEYS, cell_values, max_pending=2
    )
    folder_counts = []
    for n in range(1, 6):
        table.merge(make_ratings_df(spark, [(1, 1, 1.0), (1, 1, 1.0), (2, n, 3.0)]))
        folder_counts.append(len(table.store.folders("cells")))
        assert_same_rows(
            table.read(),
            [(1, 1, 2.0 * n), *((2, item, 3.0) for item in range(1, n + 1))],
        )
    assert folder_counts == [1, 2, 3, 1, 2]
    assert_same_rows(
        table.read_keys(make_ratings_df(spark, [(1, 1, 0.0)]).select(*PAIR_KEYS)),
        [(1, 1, 10.0)],
    )


def test_upsert_recovers_from_crash_and_is_idempotent(spark, awkward, tmp_path):
    with stop_before_commit(nth=2), pytest.raises(SimulatedCrash):
        loading.ratings_upsert(spark, awkward.path, str(tmp_path))
    initial_load = TableStore(spark, str(tmp_path)).read("current_ratings")
    assert_same_rows(
        initial_load.select(*PAIR_KEYS, "event_id"),
        {(*row[:2], None) for row in awkward.ratings},
    )
    for _ in range(2):
        merged = loading.ratings_upsert(spark, awkward.path, str(tmp_path))
        assert_matches_sql(merged, awkward, loading_sql.CURRENT_RATINGS)
        n_written = TableStore(spark, str(tmp_path)).read("current_ratings").count()
        assert (
            n_written
            == initial_load.count() + merged.filter("event_id IS NOT NULL").count()
        )


@pytest.mark.parametrize(
    ("job", "table"),
    [(loading.ratings_ingest, "ratings"), (exploring.ratings_split, "train")],
)
def test_rerun_adds_no_files(spark, awkward, tmp_path, job, table):
    job(spark, awkward.path, str(tmp_path))
    files = set(tmp_path.rglob("*"))
    job(spark, awkward.path, str(tmp_path))
    assert set(tmp_path.rglob("*")) == files
    assert (
        spark.read.parquet(str(tmp_path / table)).count()
        == TableStore(spark, str(tmp_path)).read(table).count()
    )


def test_retention_removes_only_expired_versions_from_current_run(spark, tmp_path):
    stale_writer = TableStore(spark, str(tmp_path))
    earlier_run = TableStore(spark, str(tmp_path))
    earlier_run.commit(replace={"latest": spark.range(1)})
    stale_writer.refresh()
    (tmp_path / "latest" / "notes.txt").write_text("keep me")
    store = TableStore(spark, str(tmp_path))
    store.commit(replace={"lasting": spark.range(5)})
    for n in range(RETAINED_VERSIONS + 3):
        store.commit(replace={"latest": spark.range(n)})
    for pattern in ("latest/commit=*", "_manifests/*.json"):
        assert len(list(tmp_path.glob(pattern))) == RETAINED_VERSIONS + 1
    assert (earlier_run.read("latest").count(), store.read("lasting").count()) == (1, 5)
    assert (tmp_path / "latest" / "notes.txt").exists()
    with pytest.raises(StoreError, match="Another job"):
        stale_writer.commit(properties={"writer": 2})


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        urlparse(file).path.startswith(checkpoint_dir)
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_rolling_table_keeps_only_latest_state(spark):
    state = RollingTable()
    first_version = state.save(spark.range(3))
    files = first_version.inputFiles()
    assert_same_rows(
        state.save(first_version.selectExpr("id + 1 AS id")), [(1,), (2,), (3,)]
    )
    assert not any(Path(urlparse(file).path).exists() for file in files)


def test_scratch_scope_cleans_up_its_tables_from_all_threads(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_dfs = map_concurrently(
            spark, materialize, [spark.range(1), spark.range(2)]
        )
        files = [file for df in scoped_dfs for file in df.inputFiles()]
    assert not any(Path(urlparse(file).path).exists() for file in files)
    assert unscoped_df.count() == 3


def test_cluster_without_shared_file_system_requires_checkpoint_dir():
    def make_session_stub(default_fs: str) -> SimpleNamespace:
        hadoop_conf = {"fs.defaultFS": default_fs, "hadoop.tmp.dir": "/scratch"}
        java_context = SimpleNamespace(hadoopConfiguration=lambda: hadoop_conf)
        spark_context = SimpleNamespace(
            master="yarn", getCheckpointDir=lambda: None, _jsc=java_context
        )
        return SimpleNamespace(conf={}, sparkContext=spark_context)

    assert get_shared_root(make_session_stub("hdfs://name-node")) == "/scratch"
    with pytest.raises(StoreError, match="spark.checkpoint.dir"):
        get_shared_root(make_session_stub("file:///"))
