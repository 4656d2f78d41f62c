"""Jobs that profile the ratings and prepare them for training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tastegrid.model import (
    PAIR_KEYS,
    SIDES,
    explode_components,
    union_sides,
    initialize_vectors,
)
from tastegrid.operators import matrix, profile
from tastegrid.operators.frames import union_all
from tastegrid.operators.split import (
    TEST,
    TRAIN,
    compute_split_coverage,
    training_rows,
    with_random_split,
)
from tastegrid.plans.registry import job
from tastegrid.settings import BASELINE_RANK, DEFAULT_SEED, TRAIN_FRACTION
from tastegrid.sources.store import TableStore
from tastegrid.sources.tables import Tables


@job
def ratings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rating history's row, user and movie counts, matrix dimensions and density."""
    return profile.rating_profile(Tables(spark, data_dir).ratings())


@job
def approx_monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings by month and overall, with approximate distinct counts of users, movies and pairs."""
    return profile.monthly_estimates(Tables(spark, data_dir).ratings())


@job
def activity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data skew as a histogram of ratings per user and per movie, with the cumulative share of ratings."""
    return profile.activity_histogram(Tables(spark, data_dir).ratings())


@job
def repeated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate user-movie pairs, whose ratings are summed for gradient descent training."""
    return profile.pairs_rated_again(Tables(spark, data_dir).ratings())


@job
def ratings_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    train_share: float = TRAIN_FRACTION,
) -> DataFrame:
    """Split the ratings deterministically (70/30 by default), and publish the `train` and `test` tables."""
    tables = Tables(spark, data_dir)
    store = TableStore(spark, output_dir)
    split_metadata = {
        "ratings": tables.stamp("ratings"),
        "train_share": train_share,
        "seed": seed,
    }
    if store.properties.get("split_of") != split_metadata:
        ratings = with_random_split(
            tables.ratings().select(*PAIR_KEYS, "rating"), train_share, seed
        )
        splits = {name: ratings.filter(col("split") == name) for name in (TRAIN, TEST)}
        store.commit(replace=splits, properties={"split_of": split_metadata})
    return union_all(store.read(name) for name in (TRAIN, TEST))


@job
def split_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the train and test set sizes, and count test rows with a cold-start user or movie."""
    return compute_split_coverage(with_random_split(Tables(spark, data_dir).ratings()))


@job
def matrix_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating matrix's non-zero cells in zero-based coordinate (COO) format, summing duplicates."""
    return matrix.to_coo(matrix.cell_values(Tables(spark, data_dir).ratings()))


@job
def matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the training matrix's dimensions and cell counts, which determine factor sizes and work per epoch."""
    return matrix.shape(
        matrix.cell_values(training_rows(Tables(spark, data_dir).ratings()))
    )


@job
def matrix_sparse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating matrix in compressed sparse row (CSR) format, in gradient descent traversal order."""
    return matrix.to_csr(matrix.cell_values(Tables(spark, data_dir).ratings()))


@job
def random_factors(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Initialise a seeded random rank-20 factor vector for every user and movie."""
    ratings = Tables(spark, data_dir).ratings()
    return explode_components(
        union_sides(
            *(initialize_vectors(ratings, side, BASELINE_RANK, seed) for side in SIDES)
        )
    )
