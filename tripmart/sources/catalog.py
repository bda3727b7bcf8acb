"""Spark catalog registration for SQL users and dashboards, with one database per layer."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripmart.functions.columns import quoted
from tripmart.sources.bronze import STREAMED_COLUMNS, get_stream_location
from tripmart.sources.schemas import to_ddl
from tripmart.sources.warehouse import LAYERS, Warehouse


class Catalog:
    """Publishes a warehouse as `<prefix>bronze`, `<prefix>silver` and `<prefix>gold`."""

    def __init__(self, warehouse: Warehouse, prefix: str = "") -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.prefix = prefix

    def name(self, layer: str, relation: str) -> str:
        """Return the quoted, database-qualified name of a table or view."""
        return f"{quoted(self.prefix + layer)}.{quoted(relation)}"

    def publish_files(
        self,
        layer: str,
        relation: str,
        path: str,
        schema: str,
        partition_col: str | None = None,
    ) -> str:
        """Register Parquet files as an external table and return its name. Files are not modified.

        `partition_col` is a column in `schema`, or the name and type of an additional column.
        """
        name = self._name_in_new_layer(layer, relation)
        catalog = self.spark.catalog
        if catalog.tableExists(name):
            if catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(f"{name} is taken by a view or a managed table")
            self.spark.sql(f"DROP TABLE {name}")
        partition_clause = f"PARTITIONED BY ({partition_col})" if partition_col else ""
        self.spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet {partition_clause} LOCATION {_quote_sql_string(path)}"
        )
        if partition_col:
            catalog.recoverPartitions(name)
        return name

    def publish_tables(self) -> list[str]:
        """Register every existing warehouse table with its current schema and partitions."""
        names = []
        for layer, relations in LAYERS.items():
            for table in map(self.warehouse.table, relations):
                if table.exists():
                    partition_col = table.partitioned_by()
                    schema = table.schema()
                    if partition_col and partition_col not in schema.names:
                        partition_col += " STRING"
                    table_spec = table.folder.qualified, schema.toDDL(), partition_col
                    names.append(self.publish_files(layer, table.name, *table_spec))
        if (stream_location := get_stream_location(self.warehouse)).exists():
            table_spec = stream_location.qualified, to_ddl(STREAMED_COLUMNS)
            names.append(self.publish_files("bronze", "streamed_trips", *table_spec))
        return names

    def publish_view(self, layer: str, relation: str, query: str) -> DataFrame:
        """Create or replace a view for `query` and return it as a DataFrame."""
        name = self._name_in_new_layer(layer, relation)
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
        return self.spark.table(name)

    def _name_in_new_layer(self, layer: str, relation: str) -> str:
        database = quoted(self.prefix + layer)
        path = (self.warehouse.root / layer).qualified
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote_sql_string(path)}"
        )
        return self.name(layer, relation)


def _quote_sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
