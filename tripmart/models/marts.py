"""The gold-layer data marts.

Each mart aggregates the fact table by its keys before joining dimension labels, so joins see at
most one row per key and high-volume zones cause no join skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.columns import ColumnOrName
from tripmart.functions.money import sum_totals, total_to_double, exact_sum, money_mean
from tripmart.functions.times import month_label, month_start
from tripmart.models.dimensions import with_payment, with_zone

# Stored tables are unordered, so reports sort each mart on read. Values are (column, ascending).
REPORT_ORDER = {
    "trips_by_month": ("month_start", True),
    "trips_by_vendor": ("vendor_id", True),
    "revenue_by_zone": ("revenue", False),
    "revenue_by_payment": ("revenue", False),
    "ingestion_quality": ("rejected_rows", False),
}

SUBTOTAL_COLUMNS = ("trip_count", "exact_revenue", "priced_trips")


def compute_subtotals(fact: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Aggregate `trip_count`, `exact_revenue` and `priced_trips` (non-null totals) by `keys`."""
    return fact.groupBy(*keys).agg(*_subtotal_columns())


def roll_up_subtotals(subtotals: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Roll up the output of `compute_subtotals` to a coarser grain."""
    return subtotals.groupBy(*keys).agg(*map(_sum_subtotal, SUBTOTAL_COLUMNS))


def compute_subtotal_deltas(
    added: DataFrame, removed: DataFrame, *keys: ColumnOrName
) -> DataFrame:
    """Compute the net change in subtotals from added and removed trips.

    Use `roll_up_subtotals` to merge the deltas with the stored subtotals.
    """
    signed_trips = added.withColumn("sign", F.lit(1)).unionByName(
        removed.withColumn("sign", F.lit(-1))
    )
    return signed_trips.groupBy(*keys).agg(
        F.sum("sign").alias("trip_count"),
        exact_sum(F.col("sign") * F.col("total_amount")).alias("exact_revenue"),
        F.expr("sum(if(total_amount IS NULL, 0, sign)) AS priced_trips"),
    )


def revenue() -> Column:
    """Return a subtotal row's revenue as a double, or null if no trip has a total amount."""
    return F.when(F.col("priced_trips") > 0, total_to_double("exact_revenue")).alias(
        "revenue"
    )


def avg_ticket() -> Column:
    """Return a subtotal row's average total amount, excluding trips with a null total."""
    return money_mean("exact_revenue", "priced_trips").alias("avg_ticket")


def trips_by_month(fact: DataFrame) -> DataFrame:
    """Aggregate trip count, average ticket and revenue by pickup month."""
    return compute_subtotals(fact, month_start("pickup_at").alias("month")).select(
        month_label("month").alias("year_month"),
        F.col("month").cast("timestamp_ntz").alias("month_start"),
        "trip_count",
        avg_ticket(),
        revenue(),
    )


def trips_by_vendor(fact: DataFrame) -> DataFrame:
    """Aggregate trip count, average ticket and revenue by meter vendor, including a null group."""
    return compute_subtotals(fact, "vendor_id").select(
        "vendor_id", "trip_count", avg_ticket(), revenue()
    )


def revenue_by_zone(
    fact: DataFrame, zones: DataFrame, end: str = "pickup"
) -> DataFrame:
    """Aggregate trip count and revenue by the "pickup" or "dropoff" borough and zone name.

    Zone ids with the same borough and name are merged, and trips in unknown zones are excluded.
    """
    zone_subtotals = compute_subtotals(fact, f"{end}_location_id")
    labelled_subtotals = with_zone(
        zone_subtotals, zones, end, "inner", borough="borough", zone_name="zone_name"
    )
    return roll_up_subtotals(labelled_subtotals, "borough", "zone_name").select(
        "borough", "zone_name", "trip_count", revenue(), avg_ticket()
    )


def revenue_by_payment(fact: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate trip count, revenue and tips by payment description, excluding unknown codes."""
    payment_subtotals = fact.groupBy("payment_type_id").agg(
        *_subtotal_columns(),
        exact_sum("tip_amount").alias("exact_tips"),
        F.count("tip_amount").alias("recorded_tips"),
    )
    return (
        with_payment(payment_subtotals, payments, "inner")
        .groupBy("payment_type_description")
        .agg(*map(_sum_subtotal, payment_subtotals.columns[1:]))
        .select(
            "payment_type_description",
            "trip_count",
            revenue(),
            avg_ticket(),
            total_to_double("exact_tips").alias("total_tips"),
            money_mean("exact_tips", "recorded_tips").alias("avg_tip"),
        )
    )


def ingestion_quality(rejected: DataFrame, fact: DataFrame) -> DataFrame:
    """Compute the rejection percentage per reason, from rejected bronze rows and deduplicated trips."""
    reject_pct_sql = (
        "CAST(rejected_rows * 100 AS DECIMAL(18,0)) / (rejected_rows + accepted_rows)"
    )
    return (
        rejected.groupBy("reject_reason")
        .agg(F.count("*").alias("rejected_rows"))
        .withColumn("accepted_rows", fact.agg(F.count("*")).scalar())
        .selectExpr("*", f"double(round({reject_pct_sql}, 4)) AS reject_pct")
    )


def sort_for_report(mart: DataFrame, name: str) -> DataFrame:
    """Sort a mart by its `REPORT_ORDER`, with nulls first if ascending and last if descending."""
    column, ascending = REPORT_ORDER[name]
    return mart.orderBy(column, ascending=ascending)


def _sum_subtotal(name: str) -> Column:
    return (sum_totals(name) if name.startswith("exact_") else F.sum(name)).alias(name)


def _subtotal_columns() -> list[Column]:
    return [
        F.count("*").alias("trip_count"),
        exact_sum("total_amount").alias("exact_revenue"),
        F.count("total_amount").alias("priced_trips"),
    ]
