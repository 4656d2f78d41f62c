"""Fold new ratings into a stored model by updating the user or item factors with the other side fixed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tastegrid.model import PAIR_KEYS, FactorModel, Factors
from tastegrid.operators.joins import Lookup, join_lookups
from tastegrid.operators.least_squares import fit_other_side
from tastegrid.settings import AlsSettings


def refit_active_users(
    history: DataFrame,
    events: DataFrame,
    items: Factors,
    penalty_weight: float = AlsSettings.penalty_weight,
) -> DataFrame:
    """Refit the vectors of users with an event for an item in the model, using all of their ratings."""
    known_item_events = join_lookups(events, [items.id_lookup()], "left_semi")
    active = Lookup.computed(known_item_events.select("user_id").distinct(), "user_id")
    return fit_other_side(
        _combine_ratings(join_lookups(history, [active], "left_semi"), events),
        items,
        penalty_weight,
    )


def fit_missing_items(
    history: DataFrame,
    events: DataFrame,
    model: FactorModel,
    penalty_weight: float = AlsSettings.penalty_weight,
) -> DataFrame:
    """Fit vectors for items missing from the model, using their ratings from known users."""
    new_item_ratings = join_lookups(
        _combine_ratings(history, events), [model.items.id_lookup()], "left_anti"
    )
    return fit_other_side(new_item_ratings, model.users, penalty_weight)


def upsert_vectors(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert refitted vectors into a factor table.

    `outcome` (kept, updated or inserted) is relative to the table's first write, so the upsert is idempotent.
    """
    prior_outcome = coalesce("outcome", lit("inserted"))
    outcome = when(
        col("new").isNotNull() & (prior_outcome == "kept"), "updated"
    ).otherwise(prior_outcome)
    merged_df = existing_df.join(
        updates_df.selectExpr("id", "features AS new"), "id", "full"
    )
    return merged_df.select(
        "id", coalesce("new", "features").alias("features"), outcome.alias("outcome")
    )


def _combine_ratings(history: DataFrame, events: DataFrame) -> DataFrame:
    """Union historical ratings with events, keeping older ratings of the same user-item pair."""
    return history.select(*PAIR_KEYS, "rating").unionByName(
        events.select(*PAIR_KEYS, "rating")
    )
