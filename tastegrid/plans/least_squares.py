"""Least-squares jobs: full ALS training, and fold-in of user or item factors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tastegrid.model import ITEM, PAIR_KEYS, USER, explode_components
from tastegrid.operators.frames import summary_table
from tastegrid.operators.metrics import self_matched_error
from tastegrid.operators.recommend import recommend_top_k
from tastegrid.operators.scoring import predict_known
from tastegrid.operators.split import is_test, is_train, with_time_split
from tastegrid.plans.registry import job
from tastegrid.settings import AlsSettings
from tastegrid.sources.models import save_model
from tastegrid.sources.store import TableStore
from tastegrid.sources.tables import Tables
from tastegrid.training.als import alternate, train_als
from tastegrid.training.fold_in import (
    fit_missing_items,
    refit_active_users,
    upsert_vectors,
)
from tastegrid.training.tuning import cross_validate

CANDIDATE_SETTINGS = tuple(
    AlsSettings(rank=rank, penalty_weight=weight)
    for rank in (5, 10)
    for weight in (0.02, 0.1)
)


@job
def als_factors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Factorise the full rating matrix with ALS, save the model and return its components."""
    model = train_als(Tables(spark, data_dir).ratings(), settings)
    return save_model(TableStore(spark, output_dir), model, settings).components()


@job
def als_predictions(
    spark: SparkSession, data_dir: str, settings: AlsSettings = AlsSettings()
) -> DataFrame:
    """Train ALS on all ratings and return each with its in-sample prediction, to help find large residuals."""
    ratings = Tables(spark, data_dir).ratings().select(*PAIR_KEYS, "rating")
    return predict_known(ratings, train_als(ratings, settings))


@job
def als_train_evaluate(
    spark: SparkSession,
    data_dir: str,
    settings: AlsSettings = AlsSettings(),
    rating_file: str | None = None,
) -> DataFrame:
    """Train ALS on the full rating file, and report training error with predictions matched on user and movie."""
    ratings = Tables(spark, data_dir).rating_file(rating_file).ratings
    return self_matched_error(predict_known(ratings, train_als(ratings, settings)))


@job
def als_publish_and_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Train and save an ALS model, then publish its `predictions` for the requests that it can score."""
    tables = Tables(spark, data_dir)
    store = TableStore(spark, output_dir)
    model = save_model(store, train_als(tables.ratings(), settings), settings)
    return store.publish(
        "predictions",
        predict_known(
            tables.raw("score_requests").select("request_id", *PAIR_KEYS), model
        ),
    )


@job
def als_train_recommend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Train and save an ALS model, then publish each user's top ten unrated movies."""
    ratings = Tables(spark, data_dir).ratings()
    store = TableStore(spark, output_dir)
    users, items = save_model(store, train_als(ratings, settings), settings)
    return store.publish("recommendations", recommend_top_k(users, items, ratings))


@job
def als_time_backtest(
    spark: SparkSession, data_dir: str, settings: AlsSettings = AlsSettings()
) -> DataFrame:
    """Train ALS on the earliest 70% of the ratings, and predict the rest for known users and movies."""
    ratings = with_time_split(Tables(spark, data_dir).ratings())
    return predict_known(
        ratings.filter(is_test()).drop("split"),
        train_als(ratings.filter(is_train()), settings),
    )


@job
def als_cross_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune the ALS rank and regularisation with three-fold cross-validation, then fit and save the best model."""
    model, results = cross_validate(
        Tables(spark, data_dir).ratings(), CANDIDATE_SETTINGS
    )
    best_settings = results[0].settings
    save_model(TableStore(spark, output_dir), model, best_settings)
    return summary_table(
        spark,
        [
            (
                settings.rank,
                settings.penalty_weight,
                *metrics,
                settings == best_settings,
            )
            for settings, *metrics in results
        ],
        "latent_rank INT, penalty_weight DOUBLE, n_scored BIGINT, train_mse DOUBLE, cv_mse DOUBLE, is_best BOOLEAN",
    )


@job
def als_warm_start(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Warm-start ALS from the stored item factors, save the model, and return the loss per iteration."""
    tables = Tables(spark, data_dir)
    model, losses = alternate(
        tables.ratings(), tables.factors(ITEM, settings.rank), settings
    )
    save_model(TableStore(spark, output_dir), model, settings)
    history = [
        (iteration, loss.n_ratings, loss.mse, loss.objective(settings.penalty_weight))
        for iteration, loss in enumerate(losses, 1)
    ]
    return summary_table(
        spark, history, "iteration INT, n_ratings BIGINT, mse DOUBLE, objective DOUBLE"
    )


@job
def fold_in_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit the users with new ratings, and upsert them into a working copy of the user vectors.

    The first run creates that copy. Returns its components, each with the user's `outcome`.
    """
    tables = Tables(spark, data_dir)
    store = TableStore(spark, output_dir)
    users, items = tables.model()
    if USER.table_name not in store:
        store.publish(USER.table_name, users.table.withColumn("outcome", lit("kept")))
    refitted = refit_active_users(tables.ratings(), tables.events(), items)
    updated_users = store.publish(
        USER.table_name, upsert_vectors(store.read(USER.table_name), refitted)
    )
    return explode_components(updated_users.withColumnRenamed("id", USER.key))


@job
def fold_in_new_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit vectors for movies missing from the stored model, without retraining it."""
    tables = Tables(spark, data_dir)
    new_items = fit_missing_items(tables.ratings(), tables.events(), tables.model())
    return explode_components(
        new_items.select(col("id").alias(ITEM.key), "features", "n_ratings")
    )
