"""Incremental model updates from streaming ratings."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.streaming import DataStreamWriter

from tastegrid.functions.ratings import epoch_micros
from tastegrid.model import ITEM, PAIR_KEYS, SIDES, FactorModel, explode_side_ids
from tastegrid.operators.frames import union_all
from tastegrid.operators.joins import join_lookups
from tastegrid.operators.least_squares import (
    sum_normal_equations,
    normal_equations,
    with_solution,
)
from tastegrid.operators.matrix import materialize_pair_moments
from tastegrid.settings import AlsSettings, SgdSettings
from tastegrid.sources.keyed_table import (
    KeyedTable,
    last_write_wins_table,
    with_revision,
)
from tastegrid.sources.models import load_model, save_model, upsert_model
from tastegrid.sources.store import TableStore
from tastegrid.streaming.events import deduplicate_events
from tastegrid.streaming.sinks import Progress, commit_each_batch
from tastegrid.training.als import train_als
from tastegrid.training.online_sgd import VECTOR_KEY, apply_events

RETRAINING_PERIOD = timedelta(weeks=4)
WARM_START_ITERATIONS = 3


def new_user_table(store: TableStore) -> KeyedTable:
    """Return the table of each new user's `features` and the `n_ratings` and `sums` used to solve for them."""
    return last_write_wins_table(store, "new_users", "id")


def fold_in_new_users(
    events: DataFrame,
    model: FactorModel,
    store: TableStore,
    penalty_weight: float = AlsSettings.penalty_weight,
) -> DataStreamWriter:
    """Maintain a least-squares vector for each user missing from the model, holding the item factors fixed.

    Each user's row stores fixed-size normal equation sums rather than events, so the cost of a batch
    does not grow with its users' rating history.
    """
    table = new_user_table(store)

    def process_batch(batch: DataFrame, progress: Progress) -> None:
        submodel = model.needed_for(batch)
        equations = normal_equations(
            join_lookups(batch, [submodel.users.id_lookup()], "left_anti"),
            submodel.items,
        )
        if table.exists():
            stored_sums = table.read_keys(
                batch.selectExpr("user_id AS id").distinct()
            ).select("id", "sums")
            equations = sum_normal_equations(
                equations.unionByName(stored_sums), model.rank
            )
        table.merge(
            with_revision(with_solution(equations, model.rank, penalty_weight), store),
            progress,
        )

    return commit_each_batch(
        deduplicate_events(events).select(*PAIR_KEYS, "rating"), store, process_batch
    )


def train_online(
    events: DataFrame,
    model: FactorModel,
    store: TableStore,
    settings: SgdSettings = SgdSettings(),
) -> DataStreamWriter:
    """Apply one SGD step per event with a non-zero rating, ordered by received_at, then event_id.

    A new store is initialised with a copy of `model`. Each batch upserts the vectors it updated, so
    `load_model` always returns the current model. Unknown IDs start from an untrained vector. As long
    as the source delivers events in that order, the result is independent of micro-batch boundaries.
    """
    if "model" not in store.properties:
        save_model(store, model, settings)
    user_init, item_init = (
        side.starting_vector("id", settings.rank, settings.seed) for side in SIDES
    )
    vector = coalesce(
        "features", when(col("side") == ITEM.name, item_init).otherwise(user_init)
    ).alias("features")

    def process_batch(batch: DataFrame, progress: Progress) -> None:
        stored = load_model(store).needed_for(batch).vectors()
        vectors = (
            batch.select(explode_side_ids())
            .distinct()
            .join(stored, VECTOR_KEY, "left")
            .select(*VECTOR_KEY, vector)
        )
        upsert_model(store, apply_events(batch, vectors, settings), progress)

    return commit_each_batch(
        deduplicate_events(events.filter(col("rating") != 0)), store, process_batch
    )


def retrain_periodically(
    events: DataFrame,
    history: DataFrame,
    store: TableStore,
    settings: AlsSettings = AlsSettings(),
    period: timedelta = RETRAINING_PERIOD,
) -> DataStreamWriter:
    """Append to the `events` table and, once per period, publish an ALS model trained on it and `history`.

    A new store is initialised with a model trained on `history` alone, so one is always available for
    scoring. Periods are measured by `received_at`, from the first event or the last retraining.
    Retraining warm-starts from the current item factors, so it needs only a few iterations. The
    `model_version` property counts the published models.

    The history is aggregated by user-item pair once. A pair that also appears in the events gets a second
    row. Together, the two contribute the same to the normal equations as one row of all its ratings.
    """
    history = materialize_pair_moments(history)
    if "model" not in store.properties:
        save_model(
            store,
            train_als(history, settings, lazy=True),
            settings,
            properties={"model_version": 1},
        )
    warm_start_settings = replace(
        settings, iterations=min(settings.iterations, WARM_START_ITERATIONS)
    )

    def process_batch(batch: DataFrame, progress: Progress) -> None:
        batch_start, batch_end = batch.agg(F.min("receipt"), F.max("receipt")).first()
        period_start = store.properties.get("period_start")
        ratings = batch.drop("receipt")
        period_start = batch_start if period_start is None else period_start
        if (
            batch_end is None
            or timedelta(microseconds=batch_end - period_start) < period
        ):
            store.commit(
                append={"events": ratings},
                properties={**progress, "period_start": period_start},
            )
            return
        stored_events = [store.read("events")] if "events" in store else []
        pairs = history.unionByName(
            materialize_pair_moments(union_all([*stored_events, ratings]))
        )
        model = train_als(
            pairs, warm_start_settings, load_model(store).items, lazy=True
        )
        properties = {
            **progress,
            "period_start": batch_end,
            "model_version": store.properties["model_version"] + 1,
        }
        save_model(
            store,
            model,
            warm_start_settings,
            append={"events": ratings},
            properties=properties,
        )

    deduped = deduplicate_events(events).select(
        *PAIR_KEYS, "rating", epoch_micros("received_at").alias("receipt")
    )
    return commit_each_batch(deduped, store, process_batch)
