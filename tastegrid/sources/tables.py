"""The input tables of the rating service: `<name>.parquet` files or directories under one data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tastegrid.functions.ratings import is_valid_row
from tastegrid.model import SIDES, FactorModel, Factors, Side
from tastegrid.session import map_concurrently
from tastegrid.settings import DEFAULT_RANK
from tastegrid.sources.paths import get_input_fingerprint
from tastegrid.sources.rating_files import RatingFile, escape_leading_bom
from tastegrid.sources.scratch import scratch_folder

SCHEMAS = {
    "ratings": "user_id BIGINT, item_id BIGINT, rating DOUBLE, rated_at TIMESTAMP_NTZ",
    "rating_lines": "line_text STRING",
    "rating_events": (
        "event_id BIGINT, user_id BIGINT, item_id BIGINT, rating DOUBLE, "
        "rated_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ"
    ),
    "score_requests": "request_id BIGINT, user_id BIGINT, item_id BIGINT, requested_at TIMESTAMP_NTZ",
    "served_predictions": (
        "user_id BIGINT, item_id BIGINT, prediction DOUBLE, model_tag STRING, served_at TIMESTAMP_NTZ"
    ),
    "user_factors": "id BIGINT, features ARRAY<DOUBLE>",
    "item_factors": "id BIGINT, features ARRAY<DOUBLE>",
}


@dataclass(frozen=True)
class Tables:
    """Reads the input tables with their declared schemas."""

    spark: SparkSession
    data_dir: str

    def raw(self, name: str) -> DataFrame:
        """Read a table as stored, including invalid rows."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    def ratings(self) -> DataFrame:
        """Return the valid rows of the rating history, without deduplicating."""
        return self.raw("ratings").filter(is_valid_row())

    def rating_text(self) -> str:
        """Export `rating_lines` in its original text format and return the output directory."""
        folder = f"{scratch_folder(self.spark)}/text"
        self.raw("rating_lines").select(escape_leading_bom("line_text")).write.text(
            folder
        )
        return folder

    def rating_file(self, path: str | None = None) -> RatingFile:
        """Parse and validate the rating file or directory at `path`, defaulting to a text export of `rating_lines`."""
        return RatingFile.read(self.spark, path or self.rating_text())

    def stamp(self, name: str, path: str | None = None) -> dict:
        """Return the input fingerprint of a table, or of the override `path` if given."""
        return get_input_fingerprint(
            self.spark, path or f"{self.data_dir}/{name}.parquet"
        )

    def events(self) -> DataFrame:
        """Return the valid rating events, deduplicated by `event_id`."""
        return (
            self.raw("rating_events")
            .filter(is_valid_row())
            .dropDuplicates(["event_id"])
        )

    def served_predictions(self) -> DataFrame:
        """Return the valid rows of the prediction log, without deduplicating."""
        return self.raw("served_predictions").filter(is_valid_row("prediction"))

    def factors(self, side: Side, rank: int = DEFAULT_RANK) -> Factors:
        """Load the stored user or item factors, dropping invalid vectors."""
        return Factors.sound(side, self.raw(side.table_name), rank)

    def model(self, rank: int = DEFAULT_RANK) -> FactorModel:
        """Load the stored model, dropping invalid vectors."""
        return FactorModel(
            *map_concurrently(self.spark, lambda side: self.factors(side, rank), SIDES)
        )
