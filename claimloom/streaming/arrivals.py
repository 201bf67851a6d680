"""Streaming file sources for the landing zone, and checkpointed sinks for resumable output."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from claimloom.sources.schemas import SCHEMAS
from claimloom.sources.store import TableStore


@dataclass(frozen=True)
class LandingZone:
    """A landing folder where each table's Parquet files arrive under ``<table>.parquet/``.

    ``files_per_batch`` limits the size of a micro-batch. Without a ``poll_interval`` such as
    "5 minutes", a job processes the available files and stops; the next run resumes from its checkpoint.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int | None = 1000
    poll_interval: str = ""

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def __getitem__(self, table: str) -> DataFrame:
        return self.read(self.path(table), SCHEMAS[table])

    def read(self, folder: str, schema: StructType) -> DataFrame:
        options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return self.spark.readStream.schema(schema).options(**options).parquet(folder)

    def upsert_into(
        self, store: TableStore, name: str, aggregated_df: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        """Run a streaming aggregation, upsert each micro-batch's updates and return the saved table.

        Writes are idempotent: a batch replayed after a restart upserts the same rows under the same keys.
        """

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            store.upsert(name, batch_df, key, note={"batch": batch_id})

        self.run(
            aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
            store,
            name,
        )
        if store.has(name):
            return store.consolidate(name)
        null_columns = [
            lit(None).cast(field.dataType).alias(field.name)
            for field in aggregated_df.schema
        ]
        return self.spark.range(0).select(*null_columns)

    def append_into(
        self, store: TableStore, name: str, stream_df: DataFrame
    ) -> DataFrame:
        """Append a stream to the folder ``name`` under the store's root and return its contents.

        The file sink's metadata log ensures that readers see only committed batches, each exactly once.
        """
        folder = f"{store.root}/{name}"
        self.run(
            stream_df.writeStream.format("parquet").option("path", folder), store, name
        )
        return self.spark.read.schema(stream_df.schema).parquet(folder)

    def run(self, writer: DataStreamWriter, store: TableStore, name: str) -> None:
        """Run a streaming query checkpointed under ``name``. Raise if a watermark dropped rows."""
        if self.poll_interval:
            writer = writer.trigger(processingTime=self.poll_interval)
        else:
            writer = writer.trigger(availableNow=True)
        query = writer.option(
            "checkpointLocation", f"{store.root}/progress/{name}"
        ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        operators = [
            operator
            for progress in query.recentProgress
            for operator in progress.stateOperators
        ]
        if dropped_count := sum(
            operator.numRowsDroppedByWatermark for operator in operators
        ):
            raise RuntimeError(
                f"{name} lost {dropped_count} rows that came behind its watermark"
            )
