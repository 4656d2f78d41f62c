"""Parsing and validation of text files with one `user::item::rating::time` line per rating."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    get,
    lit,
    monotonically_increasing_id,
    shiftleft,
    size,
    spark_partition_id,
    split,
    when,
)

from tastegrid.errors import InvalidLinesError
from tastegrid.functions.ratings import is_finite
from tastegrid.sources.scratch import materialize
from tastegrid.sources.store import TableStore

log = logging.getLogger(__name__)

SEPARATOR = "::"
PADDING = " \t"
BYTE_ORDER_MARK = "\ufeff"
VALID = "valid"
# Spark's casts alone would also accept '3d', '0x1p3' and control characters around a number.
ID_PATTERN = r"\A\+?[0-9]++\z"
RATING_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line (column `value`, batch or streaming) into typed fields and a validation status.

    `verdict` is the first matching status: blank, too_few_fields, bad_user_id, bad_item_id,
    bad_rating, valid. IDs must be positive 64-bit integers and the rating a finite decimal number.
    Fields are trimmed, and those after the third are ignored. Only invalid lines retain their raw text.
    """
    parsed = lines.withColumn("fields", split("value", SEPARATOR, 4)).withColumns(
        {
            "user_id": _parse_numeric_field(0, ID_PATTERN, "long"),
            "item_id": _parse_numeric_field(1, ID_PATTERN, "long"),
            "rating": _parse_numeric_field(2, RATING_PATTERN, "double"),
        }
    )
    verdict = (
        when(btrim("value", lit(PADDING)) == "", "blank")
        .when(size("fields") < 3, "too_few_fields")
        .when(_fails(col("user_id") > 0), "bad_user_id")
        .when(_fails(col("item_id") > 0), "bad_item_id")
        .when(_fails(is_finite("rating")), "bad_rating")
        .otherwise(VALID)
    )
    line_text = when(col("verdict") != VALID, col("value"))
    return parsed.withColumn("verdict", verdict).select(
        "user_id", "item_id", "rating", line_text.alias("line_text"), "verdict"
    )


def _parse_numeric_field(index: int, pattern: str, data_type: str) -> Column:
    field = btrim(get("fields", index), lit(PADDING))
    return when(field.rlike(pattern), field.try_cast(data_type))


def _fails(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)


def escape_leading_bom(line_col: str) -> Column:
    """Escape a leading byte order mark (BOM) so lines round-trip when written as one text file per partition.

    Readers strip a BOM at the start of a file, so it is doubled if a partition's first line starts with one.
    """
    is_first_row = monotonically_increasing_id() == shiftleft(
        spark_partition_id().cast("long"), 33
    )
    escaped = concat(lit(BYTE_ORDER_MARK), line_col)
    return when(
        is_first_row & col(line_col).startswith(BYTE_ORDER_MARK), escaped
    ).otherwise(col(line_col))


def valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the ratings from the lines that passed validation."""
    return parsed.filter(col("verdict") == VALID).select("user_id", "item_id", "rating")


def invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw text and rejection reason of each invalid line."""
    return parsed.filter(col("verdict") != VALID).select(
        "line_text", col("verdict").alias("reason")
    )


@dataclass(frozen=True)
class RatingFile:
    """A rating file or directory of files, parsed once, with line counts by validation status."""

    path: str
    parsed: DataFrame
    verdicts: dict[str, int]

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "RatingFile":
        parsed = materialize(parse_lines(spark.read.text(path)))
        rating_file = cls(
            path, parsed, dict(sorted(parsed.groupBy("verdict").count().collect()))
        )
        if rating_file.n_skipped:
            log.warning("%s", rating_file._complaint())
        return rating_file

    @property
    def ratings(self) -> DataFrame:
        return valid_rows(self.parsed)

    @property
    def n_valid(self) -> int:
        return self.verdicts.get(VALID, 0)

    @property
    def n_skipped(self) -> int:
        return sum(self.verdicts.values()) - self.n_valid

    def publish(
        self, store: TableStore, strict: bool = False, stamp: dict | None = None
    ) -> None:
        """Overwrite the `ratings` and `quarantine` tables. If `strict`, any invalid line fails the load.

        The input fingerprint `stamp` is saved as the `loaded_from` property so later loads can detect the same input.
        """
        if strict and self.n_skipped:
            raise InvalidLinesError(f"Load refused. {self._complaint()}")
        store.commit(
            replace={"ratings": self.ratings, "quarantine": invalid_lines(self.parsed)},
            properties={
                "n_valid_lines": self.n_valid,
                "n_skipped_lines": self.n_skipped,
                "loaded_from": stamp,
            },
        )

    def _complaint(self) -> str:
        reasons = ", ".join(
            f"{n} {verdict}" for verdict, n in self.verdicts.items() if verdict != VALID
        )
        return f"{self.n_skipped} of {self.n_skipped + self.n_valid} lines in {self.path} are invalid: {reasons}."
