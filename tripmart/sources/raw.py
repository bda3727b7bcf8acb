"""The raw zone: monthly extracts as Parquet files under year=YYYY/month=MM."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructType,
)

from tripmart.functions.columns import quoted
from tripmart.functions.times import utc_now, timestamp_ntz_lit
from tripmart.operators.dedup import keep_latest_batch
from tripmart.sources.drift import cast_without_loss
from tripmart.sources.files import Location
from tripmart.sources.schemas import (
    DELIVERY_COLUMNS,
    LINEAGE_COLUMNS,
    TRIP_COLUMNS,
    to_ddl,
    create_empty_df,
)

MONTH_FOLDER = "substring_index(_source_file, '/', 2)"


class LandingError(RuntimeError):
    """Raised when a requested month has no delivery."""


def land_extracts(
    extracts_df: DataFrame,
    root: str,
    year: int | None = None,
    months: Sequence[int] = (),
) -> None:
    """Overwrite each month's partition under `root` with its latest delivery.

    Data is partitioned by extract month, not by trip timestamps, and other partitions are left
    unchanged. `year` and `months` filter the extracts to land. If any of the `months` has no
    delivery, nothing is written and `LandingError` is raised.
    """
    if months and year is None:
        raise ValueError("months need a year")
    if year is not None:
        extracts_df = extracts_df.filter(F.col("extract_year") == year)
    if months:
        extracts_df = extracts_df.filter(F.col("extract_month").isin(list(months)))
        delivered = {
            row[0] for row in extracts_df.select("extract_month").distinct().collect()
        }
        if missing := sorted(set(months) - delivered):
            raise LandingError(f"no delivery for months {missing} of {year}")
    (
        keep_latest_batch(
            extracts_df, ["extract_year", "extract_month"], "delivered_at"
        )
        .withColumn("year", F.col("extract_year"))
        .withColumn(
            "month", F.expr("concat(if(extract_month < 10, '0', ''), extract_month)")
        )
        .drop(*DELIVERY_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month")
        .parquet(root)
    )


def scan_raw(
    spark: SparkSession,
    root: str,
    ingested_at: datetime | None = None,
    subfolder: str = "",
) -> DataFrame:
    """Recursively read .parquet files under `root` or its `subfolder`, adding lineage columns.

    The schema is inferred from the files. Column names match case-insensitively, missing columns
    are filled with null, and partition discovery is disabled. Known columns are cast to their
    declared type and others to the widest type across files. Raises `SchemaDriftError` if a cast
    would change a value.
    """
    location = Location(spark, root)
    ingested_at = ingested_at or utc_now()
    raw_dfs = _read_schema_groups([location / subfolder])
    dfs = [
        _normalize_columns(add_lineage_columns(df, location, ingested_at))
        for df in raw_dfs
    ]
    if not dfs:
        return create_empty_df(spark, to_ddl(TRIP_COLUMNS | LINEAGE_COLUMNS))
    target_types = _resolve_common_types(dfs)
    combined_df = _union_by_name(cast_without_loss(df, target_types) for df in dfs)
    data_cols = [
        quoted(name) for name in combined_df.columns if name not in LINEAGE_COLUMNS
    ]
    return combined_df.select(*data_cols, *LINEAGE_COLUMNS)


def add_lineage_columns(
    df: DataFrame, root: Location, ingested_at: datetime
) -> DataFrame:
    """Add the ingestion timestamp and each row's source file path relative to `root`."""
    prefix = f"{root.uri_path}/"
    uri = F.col("_metadata.file_path")
    relative_path = F.substr(uri, F.instr(uri, prefix) + len(prefix))
    # Escape plus signs: they are literal in paths, but url_decode would turn them into spaces.
    decoded = F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))
    return df.withColumns(
        {"_ingested_at": timestamp_ntz_lit(ingested_at), "_source_file": decoded}
    )


def month_folder() -> Column:
    """Return the year=YYYY/month=MM prefix of the source file path."""
    return F.expr(MONTH_FOLDER)


def extract_year() -> Column:
    """Parse the year from the source file path."""
    return F.regexp_extract("_source_file", r"^year=(-?\d+)/", 1).try_cast("int")


def _read_schema_groups(locations: list[Location]) -> list[DataFrame]:
    """Return one DataFrame per group of consecutive files with compatible schemas.

    Spark merges footer schemas in a distributed job but fails on type conflicts. Types change
    rarely and folders sort by date, so bisecting the list finds each change in a few attempts.
    """
    if not locations:
        return []
    reader = locations[0].spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet", mergeSchema=True
    )
    try:
        return [reader.parquet(*(location.pattern for location in locations))]
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return []
        raise
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
    if len(locations) == 1:
        locations = [locations[0] / name for name in locations[0].names()]
    middle = len(locations) // 2
    return _read_schema_groups(locations[:middle]) + _read_schema_groups(
        locations[middle:]
    )


def _normalize_columns(df: DataFrame) -> DataFrame:
    """Lowercase column names and cast trip timestamps (wall-clock times) to TIMESTAMP_NTZ."""
    df = df.toDF(*(name.lower() for name in df.columns))
    ltz_cols = [
        name
        for name, dtype in df.dtypes
        if dtype == "timestamp" and name in TRIP_COLUMNS
    ]
    return df.withColumns(
        {name: F.col(name).cast("timestamp_ntz") for name in ltz_cols}
    )


def _resolve_common_types(dfs: Sequence[DataFrame]) -> dict[str, DataType]:
    """Resolve target column types, giving precedence to the declared schema.

    Conflicting numeric types are widened; any other conflict falls back to string.
    """
    types_by_col = defaultdict(set)
    for df in dfs:
        for field in df.schema:
            types_by_col[field.name].add(field.dataType)

    def widen(dtypes: set[DataType]) -> DataType:
        if all(isinstance(t, IntegralType) for t in dtypes):
            return LongType()
        return (
            DoubleType()
            if all(isinstance(t, NumericType) for t in dtypes)
            else StringType()
        )

    widened = {
        name: widen(dtypes) for name, dtypes in types_by_col.items() if len(dtypes) > 1
    }
    declared_schema = StructType.fromDDL(to_ddl(TRIP_COLUMNS))
    return widened | {field.name: field.dataType for field in declared_schema}


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
