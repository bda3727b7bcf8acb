"""Quarantine every row that fails validation, so dropped rows can be audited."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.models.staging import is_valid, quarantined_trips
from tripmart.quality.checks import DataTestError
from tripmart.sources.warehouse import Warehouse


def quarantine_invalid_rows(warehouse: Warehouse, bronze: DataFrame) -> None:
    """Overwrite the quarantine table and reconcile valid plus quarantined counts with bronze."""
    quarantine = warehouse.table("quarantined_trips")
    quarantine.replace(quarantined_trips(bronze, warehouse.settings))
    count_subquery = quarantine.read().agg(F.count("*")).scalar()
    bronze_counts = bronze.agg(F.count("*"), F.count_if(is_valid(warehouse.settings)))
    total, valid, quarantined = bronze_counts.select("*", count_subquery).first()
    if valid + quarantined != total:
        raise DataTestError(
            f"{valid} valid and {quarantined} quarantined rows are not {total}"
        )
