"""Serve predictions for a stream of scoring requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from tastegrid.model import PAIR_KEYS, FactorModel
from tastegrid.operators.scoring import predict_known, predict_with_status
from tastegrid.sources.models import load_model
from tastegrid.sources.store import TableStore
from tastegrid.streaming.sinks import Progress, commit_each_batch


def score_with_fixed_model(
    requests: DataFrame, model: FactorModel, store: TableStore
) -> DataStreamWriter:
    """Append a row to the `predictions` table for each request whose user and item are in the model."""

    def score_batch(batch_df: DataFrame, progress: Progress) -> None:
        store.commit(
            append={"predictions": predict_known(batch_df, model.needed_for(batch_df))},
            properties=progress,
        )

    return commit_each_batch(
        requests.select("request_id", *PAIR_KEYS), store, score_batch
    )


def score_with_latest_model(
    requests: DataFrame, model_root: str, store: TableStore
) -> DataStreamWriter:
    """Append a result for every request, using the latest model published under `model_root`.

    Models still being trained or saved are not visible, so scoring never blocks and each batch uses
    a single model. Each row includes the `model_version` used and the prediction's `status`.
    """

    def score_batch(batch_df: DataFrame, progress: Progress) -> None:
        model_store = TableStore(store.spark, model_root)
        predictions = predict_with_status(
            batch_df, load_model(model_store).needed_for(batch_df)
        )
        predictions = predictions.withColumn(
            "model_version", lit(model_store.properties["model_version"])
        )
        store.commit(append={"predictions": predictions}, properties=progress)

    return commit_each_batch(
        requests.select("request_id", *PAIR_KEYS), store, score_batch
    )
