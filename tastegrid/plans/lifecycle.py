"""Model lifecycle jobs: learning curve analysis and model promotion."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tastegrid.model import PAIR_KEYS
from tastegrid.operators.frames import summary_table
from tastegrid.operators.scoring import predict_with_status
from tastegrid.plans.registry import job
from tastegrid.settings import AlsSettings, SgdSettings
from tastegrid.sources.models import save_model
from tastegrid.sources.scratch import materialize
from tastegrid.sources.store import TableStore
from tastegrid.sources.tables import Tables
from tastegrid.training.als import train_als
from tastegrid.training.tuning import errors_by_share

LEARNING_CURVE_FRACTIONS = (0.1, 0.3, 0.5, 0.7)
COMPARED_MODELS = ("stored", "candidate")


@job
def learning_curve(
    spark: SparkSession,
    data_dir: str,
    shares: Sequence[float] = LEARNING_CURVE_FRACTIONS,
    als: AlsSettings = AlsSettings(),
    sgd: SgdSettings = SgdSettings(),
    rating_file: str | None = None,
) -> DataFrame:
    """Report ALS and SGD error on a fixed test set by training fraction, to show whether more ratings would help."""
    return errors_by_share(
        Tables(spark, data_dir).rating_file(rating_file).ratings, shares, sgd, als
    )


@job
def model_promotion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Warm-start a candidate from the stored model, and promote it only if its MSE on new ratings is lower.

    The output directory holds the live model, which `restore_model` can roll back. The nested `candidate`
    store holds the retrained model and the `comparison` table. Returns that table: per model, the number of
    events it scores, the number both models score, its MSE on those common events, and whether it is live.
    """
    tables = Tables(spark, data_dir)
    live_store = TableStore(spark, output_dir)
    candidate_store = TableStore(spark, f"{live_store.root}/candidate")
    stored_model = tables.model(settings.rank)
    if "model" not in live_store.properties:
        save_model(live_store, stored_model, settings, properties={"origin": "stored"})
    candidate_model = save_model(
        candidate_store,
        train_als(tables.ratings(), settings, stored_model.items),
        settings,
    )
    models = dict(zip(COMPARED_MODELS, (stored_model, candidate_model)))
    scored = tables.events().select(*PAIR_KEYS, "rating")
    for name, model in models.items():
        scored = (
            predict_with_status(materialize(scored), model)
            .drop("status")
            .withColumnRenamed("prediction", name)
        )
    both_scored = "FILTER (WHERE stored IS NOT NULL AND candidate IS NOT NULL)"
    metrics = scored.selectExpr(
        *(
            f"(count({name}), count(*) {both_scored}, avg(pow(rating - {name}, 2)) {both_scored} AS mse)"
            for name in COMPARED_MODELS
        )
    ).first()
    best_name = (
        "candidate"
        if metrics[0].mse is not None and metrics[1].mse < metrics[0].mse
        else "stored"
    )
    rows = [
        (name, *model_metrics, name == best_name)
        for name, model_metrics in zip(COMPARED_MODELS, metrics)
    ]
    schema = (
        "model STRING, n_scored BIGINT, n_common BIGINT, mse DOUBLE, is_live BOOLEAN"
    )
    comparison = candidate_store.publish(
        "comparison", summary_table(spark, rows, schema)
    )
    if (best_name, live_store.properties.get("origin")) != ("stored", "stored"):
        save_model(
            live_store, models[best_name], settings, properties={"origin": best_name}
        )
    return comparison
