"""Read, write and parse CSV lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.sources.files import Location
from tripmart.sources.schemas import INPUT_COLUMNS

# RFC 4180: embedded quotes are escaped by doubling, and whitespace is preserved.
_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
ZONE_FIELDS = tuple(INPUT_COLUMNS["zone_lookup"])


def write_csv(df: DataFrame, path: str) -> None:
    """Write a lookup table to a new folder as UTF-8 CSV with a header."""
    df.write.options(**_CSV_OPTIONS).csv(path, header=True, encoding="UTF-8")


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a UTF-8 CSV lookup table with a header, matching columns by position.

    A malformed record fails the job. Unquoted empty fields are read as null and quoted ones as
    empty strings. Spark only distinguishes them if `nullValue` is non-empty, so it is set to NUL.
    """
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS, nullValue="\0")
    pattern = Location(spark, path).pattern
    return reader.csv(
        pattern, header=True, encoding="UTF-8", multiLine=True, mode="FAILFAST"
    )


def parse_zone_lines(lines_df: DataFrame) -> DataFrame:
    """Parse CSV lines from zone lookup editions into typed records with `is_valid` and raw text.

    Headers and empty lines are skipped. A record is valid if it has exactly four fields and the
    first is 1 to 18 digits; otherwise its fields are null. Lines are parsed independently, so an
    unbalanced quote cannot corrupt subsequent records.
    """
    df = lines_df.filter("line_no <> 1 AND line_text <> ''")
    schema = ", ".join(f"{name} string" for name in ZONE_FIELDS)
    delimiter_count = F.regexp_count(
        F.regexp_replace("line_text", '"[^"]*"', ""), F.lit(",")
    )
    has_id = F.coalesce(
        F.col("fields.locationid").rlike(r"\A[0-9]{1,18}\z"), F.lit(False)
    )
    parsed_df = df.withColumn(
        "fields", F.from_csv("line_text", schema, _CSV_OPTIONS)
    ).withColumn("is_valid", (delimiter_count == len(ZONE_FIELDS) - 1) & has_id)
    field_exprs = [
        f"CAST(CASE WHEN is_valid THEN nullif(fields.{name}, '') END AS {dtype}) AS {name}"
        for name, dtype in INPUT_COLUMNS["zone_lookup"].items()
    ]
    return parsed_df.selectExpr(
        "edition_date", "line_no", "is_valid", *field_exprs, "line_text"
    )
