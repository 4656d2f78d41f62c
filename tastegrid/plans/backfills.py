"""Backfill jobs that run the streaming pipelines over the stored tables.

Each table is replayed as a stream in several batches, and the query is stopped and restarted from its
checkpoint between them. Each function returns the job's output table after the last batch. A backfill
starts from empty state, so `output_dir` must be new or empty.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.errors import StoreError
from tastegrid.functions.ratings import epoch_micros
from tastegrid.model import SIDES, explode_components, union_sides
from tastegrid.operators.matrix import to_coo
from tastegrid.plans.registry import job
from tastegrid.session import temporary_setting
from tastegrid.settings import AlsSettings
from tastegrid.sources.models import factor_table
from tastegrid.sources.paths import HadoopPath
from tastegrid.sources.rating_files import parse_lines, valid_rows
from tastegrid.sources.scratch import new_folder_path
from tastegrid.sources.store import TableStore
from tastegrid.sources.tables import Tables
from tastegrid.streaming import learning, loading, monitoring, serving
from tastegrid.streaming.replay import (
    Replay,
    compute_batch_boundaries,
    replay_to_completion,
)
from tastegrid.streaming.sinks import append_to_folder, read_appended

ARRIVAL_TIME_COLUMNS = {
    "rating_events": "received_at",
    "score_requests": "requested_at",
    "served_predictions": "served_at",
}


@job
def stream_ratings_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest incoming rating files into a typed table exactly once, and quarantine invalid lines."""
    output_path = _resolve_output_dir(spark, output_dir)
    lines = Replay(
        Tables(spark, data_dir).raw("rating_lines").toDF("value"),
        F.hash("value"),
        "text",
    )
    replay_to_completion([lines], loading.load_lines(lines.stream, output_path))
    return valid_rows(read_appended(parse_lines(lines.stream), output_path))


@job
def stream_matrix_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the sparse matrix by adding each rating event to its cell."""
    tables, store = _open(spark, data_dir, output_dir)
    (events,) = _build_replays(tables, "rating_events")
    replay_to_completion(
        [events], loading.add_to_cells(events.stream, tables.ratings(), store)
    )
    return to_coo(loading.cell_table(store).read())


@job
def stream_ratings_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain exact counts, matrix dimensions and density for the rating events."""
    tables, store = _open(spark, data_dir, output_dir)
    (events,) = _build_replays(tables, "rating_events")
    replay_to_completion([events], monitoring.track_profile(events.stream, store))
    return store.read("profile")


@job
def stream_daily_mse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the stored model's daily MSE and coverage to detect when it needs retraining."""
    tables, store = _open(spark, data_dir, output_dir)
    (events,) = _build_replays(tables, "rating_events")
    replay_to_completion(
        [events], monitoring.track_daily_error(events.stream, tables.model(), store)
    )
    return store.read("daily_error").drop("sse")


@job
def stream_prediction_feedback(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each rating event to the predictions served for its user and movie in the preceding 24 hours."""
    tables = Tables(spark, data_dir)
    output_path = _resolve_output_dir(spark, output_dir)
    events, predictions = _build_replays(tables, "rating_events", "served_predictions")
    is_hot_user = monitoring.detect_hot_users(tables.raw("served_predictions"))
    n_salts = monitoring.choose_salt_count(
        tables.raw("served_predictions"), is_hot_user
    )
    matches = monitoring.match_feedback(
        events.stream, predictions.stream, n_salts, is_hot_user
    )
    # The query restarts for each batch and reloads its state from the checkpoint, so cached state is never reused.
    with temporary_setting(
        spark, "spark.sql.streaming.maxBatchesToRetainInMemory", "0"
    ):
        replay_to_completion(
            [events, predictions], append_to_folder(matches, output_path)
        )
    return read_appended(matches, output_path)


@job
def stream_score_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score requests with the stored model as they arrive, dropping unknown users and movies."""
    tables, store = _open(spark, data_dir, output_dir)
    (requests,) = _build_replays(tables, "score_requests")
    replay_to_completion(
        [requests],
        serving.score_with_fixed_model(requests.stream, tables.model(), store),
    )
    return store.read("predictions")


@job
def stream_user_fold_in(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fold in cold-start users on their first rating, and update their vectors with each later rating."""
    tables, store = _open(spark, data_dir, output_dir)
    (events,) = _build_replays(tables, "rating_events")
    replay_to_completion(
        [events], learning.fold_in_new_users(events.stream, tables.model(), store)
    )
    users = learning.new_user_table(store).read()
    return explode_components(
        users.selectExpr("id AS user_id", "features", "n_ratings AS n_events")
    )


@job
def stream_online_sgd(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the stored model online with one SGD step per event, and return the updated vectors."""
    tables, store = _open(spark, data_dir, output_dir)
    (events,) = _build_replays(tables, "rating_events")
    replay_to_completion(
        [events], learning.train_online(events.stream, tables.model(), store)
    )
    vectors = union_sides(*(factor_table(store, side).read() for side in SIDES))
    return explode_components(vectors.filter("revision IS NOT NULL").drop("revision"))


@job
def stream_als_retrain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: AlsSettings = AlsSettings(),
    period: timedelta = learning.RETRAINING_PERIOD,
) -> DataFrame:
    """Retrain ALS periodically as rating events arrive, and score each request with the latest available model.

    Returns every request with its status, its prediction and the `model_version` that scored it. That
    version is never trained on events received after the request. The stores `model` and `answers` are
    written under `output_dir`.
    """
    tables = Tables(spark, data_dir)
    output_path = _resolve_output_dir(spark, output_dir)
    model_store = TableStore(spark, f"{output_path}/model")
    prediction_store = TableStore(spark, f"{output_path}/answers")
    events, requests = _build_replays(tables, "rating_events", "score_requests")
    replay_to_completion(
        [events, requests],
        serving.score_with_latest_model(
            requests.stream, model_store.root, prediction_store
        ),
        learning.retrain_periodically(
            events.stream, tables.ratings(), model_store, settings, period
        ),
    )
    return prediction_store.read("predictions")


def _open(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[Tables, TableStore]:
    return Tables(spark, data_dir), TableStore(
        spark, _resolve_output_dir(spark, output_dir)
    )


def _resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    if output_dir and HadoopPath(spark, output_dir).names():
        raise StoreError(
            f"{output_dir} is not empty. A backfill needs a new output folder."
        )
    return output_dir or new_folder_path(spark, "output")


def _build_replays(tables: Tables, *table_names: str) -> list[Replay]:
    """Build a replay stream for each table, with shared batch boundaries."""
    arrival_times = {
        name: epoch_micros(ARRIVAL_TIME_COLUMNS[name]) for name in table_names
    }
    boundaries = compute_batch_boundaries(
        *(tables.raw(name).select(time_col) for name, time_col in arrival_times.items())
    )
    return [
        Replay(tables.raw(name), time_col, cuts=boundaries)
        for name, time_col in arrival_times.items()
    ]
