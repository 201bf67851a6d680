"""Access to the input tables by name."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimloom.functions.identifiers import PatientKey
from claimloom.operators.lookup import heavy_keys
from claimloom.session import run_concurrently
from claimloom.sources.deliveries import LoadPeriod
from claimloom.sources.schemas import SCHEMAS, check_schema

ALL_ROWS = "all rows"
CATALOG_PREFIX = "catalog:"


class Warehouse:
    """Provides the claims tables and code lists, loading and validating each on first access.

    ``view`` identifies which rows of the underlying files the tables expose, so that a resumed run
    can detect a change of input. It defaults to an id unique to this instance.
    """

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[str], DataFrame],
        view: str | None = None,
    ):
        self.spark = spark
        self.view = view or uuid.uuid4().hex
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}
        self._heavy: dict[tuple[str, PatientKey], DataFrame] = {}

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        data_dir: str,
        schemas: Mapping[str, StructType] = SCHEMAS,
    ) -> Warehouse:
        """Read tables from ``<data_dir>/<name>.parquet``, each a file or a folder of files.

        ``data_dir`` also accepts ``catalog:<database>``, so any job can read from a catalog database.
        """
        if data_dir.startswith(CATALOG_PREFIX):
            return cls.from_catalog(
                spark, data_dir.removeprefix(CATALOG_PREFIX), schemas
            )

        def open_table(name: str) -> DataFrame:
            path = f"{data_dir}/{name}.parquet"
            check_schema(name, spark.read.parquet(path).schema, schemas[name])
            return spark.read.schema(schemas[name]).parquet(path)

        return cls(spark, open_table, ALL_ROWS)

    @classmethod
    def from_catalog(
        cls,
        spark: SparkSession,
        database: str,
        schemas: Mapping[str, StructType] = SCHEMAS,
    ) -> Warehouse:
        """Read tables registered as ``<database>.<name>`` in the session's catalog."""

        def open_table(name: str) -> DataFrame:
            df = spark.table(f"{database}.{name}")
            check_schema(name, df.schema, schemas[name])
            return df.to(schemas[name])

        return cls(spark, open_table, ALL_ROWS)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open_table(name)
        return self._opened[name]

    def open(self, names: Iterable[str]) -> None:
        """Load and validate several tables concurrently, since file listing is slow."""
        run_concurrently(self.spark, self.__getitem__, set(names) - set(self._opened))

    def heavy_patients(self, name: str, patient: PatientKey) -> DataFrame:
        """Return a table's skewed patient ids (see ``heavy_keys``), cached for reuse across joins."""
        if (name, patient) not in self._heavy:
            self._heavy[name, patient] = heavy_keys(
                self[name].select(patient.patient_id()), ["patient_id"]
            )
        return self._heavy[name, patient]

    def replacing(self, overrides: Mapping[str, DataFrame]) -> Warehouse:
        """Return a warehouse with some tables overridden, for example by streams or subsets."""
        return Warehouse(
            self.spark,
            lambda name: overrides[name] if name in overrides else self[name],
        )

    def received(self, period: LoadPeriod) -> Warehouse:
        """Filter to the claims received in ``period``. Code lists have no load time and are not filtered."""

        def open_table(name: str) -> DataFrame:
            df = self[name]
            return period.select(df) if "received_at" in df.columns else df

        return Warehouse(
            self.spark, open_table, f"{self.view} received {period.bounds()}"
        )
