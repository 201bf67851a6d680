"""A table store that registers its tables in the Spark catalog."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from claimloom.sources.store import TableStore


class CatalogStore(TableStore):
    """Stores unpartitioned Parquet tables under a database's location, as external tables of that database."""

    def __init__(self, spark: SparkSession, database: str):
        super().__init__(
            spark, unquote(spark.catalog.getDatabase(database).locationUri)
        )
        self.database = database

    def write(
        self, name: str, rows: DataFrame, *, note: dict | None = None
    ) -> DataFrame:
        if self._is_managed(name):
            self._unregister(name)
        super().write(name, rows, note=note)
        self._unregister(name)
        return self.spark.catalog.createTable(
            self._qualified(name), self.folder(name), "parquet", rows.schema
        )

    def drop(self, name: str) -> None:
        self._unregister(name)
        super().drop(name)

    def listed(self) -> dict[str, DataFrame]:
        """Return all tables in the database by name, including those created outside this store."""
        tables = (
            self.spark.sql(f"SHOW TABLES IN {self.database}")
            .filter("NOT isTemporary")
            .collect()
        )
        return {
            row.tableName: self.spark.table(self._qualified(row.tableName))
            for row in tables
        }

    def _unregister(self, name: str) -> None:
        """Drop the catalog entry, first backing up a managed table's files, which the drop would delete."""
        if self._is_managed(name):
            details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self._qualified(name)}")
            self._set_aside(
                name,
                unquote(details.filter("col_name = 'Location'").tail(1)[0].data_type),
            )
        self.spark.sql(f"DROP TABLE IF EXISTS {self._qualified(name)}")

    def _is_managed(self, name: str) -> bool:
        catalog = self.spark.catalog
        qualified_name = self._qualified(name)
        return (
            catalog.tableExists(qualified_name)
            and catalog.getTable(qualified_name).tableType == "MANAGED"
        )

    def _qualified(self, name: str) -> str:
        return f"{self.database}.{name}"
