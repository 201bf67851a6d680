"""Reorder landed data by ``received_at`` for watermarked streams.

A watermark tracks the maximum event time seen. If a load's files overlap in time and span several
micro-batches, the later batches fall behind the watermark and Spark silently drops their rows.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from claimloom.scratch import compute_metrics
from claimloom.sources.deliveries import timestamp_ntz_literal
from claimloom.sources.files import FileSystem
from claimloom.sources.store import TableStore
from claimloom.streaming.arrivals import LandingZone

log = logging.getLogger(__name__)


def get_late_rows_folder(store: TableStore, table: str) -> str:
    return f"{store.root}/late_{table}"


@dataclass(frozen=True)
class OrderedFeed:
    """A landing zone table, transformed by ``prepare`` and range-partitioned into files by ``received_at``.

    Rows ingested by a single ``catch_up`` may be in any order. Rows that are ``max_disorder`` or more
    behind the latest timestamp of an earlier call can no longer be reordered and are quarantined
    (see ``get_late_rows_folder``).
    """

    arrivals: LandingZone
    store: TableStore
    table: str
    max_disorder: dt.timedelta
    prepare: Callable[[DataFrame], DataFrame]

    def catch_up(self) -> None:
        single_batch_zone = replace(
            self.arrivals, files_per_batch=None, poll_interval=""
        )
        writer = single_batch_zone[self.table].writeStream.foreachBatch(self._take_in)
        single_batch_zone.run(writer, self.store, f"ordered_{self.table}")

    def stream(self) -> DataFrame:
        """Stream the prepared rows in order, ``files_per_batch`` files at a time."""
        FileSystem(self.store.spark, self._folder).make_folder(self._folder)
        return self.arrivals.read(
            self._folder, self.prepare(self.arrivals[self.table]).schema
        )

    @property
    def _folder(self) -> str:
        return f"{self.store.root}/progress/files/{self.table}"

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        """Range-partition and stage a batch once, then publish its files oldest first.

        A replayed batch publishes only the files still in staging.
        """
        staging = TableStore(self.store.spark, f"{self.store.root}/progress/staging")
        metadata = staging.note(self.table)
        if metadata.get("batch") != batch_id:
            if max_received_at := metadata.get("newest"):
                batch_df = self._without_late_rows(
                    batch_df, batch_id, dt.datetime.fromisoformat(max_received_at)
                )
            batch_max = compute_metrics(batch_df, newest=F.max("received_at"))["newest"]
            max_received_at = max(
                filter(None, [max_received_at, batch_max and batch_max.isoformat()]),
                default=None,
            )
            prepared_df = self.prepare(batch_df)
            partitioned_df = prepared_df.repartitionByRange(
                "received_at", xxhash64(*prepared_df.columns)
            )
            staging.write(
                self.table,
                partitioned_df,
                note={"batch": batch_id, "newest": max_received_at},
            )

        fs = FileSystem(self.store.spark, self._folder)
        staging_dir = staging.folder(self.table)
        mtime_ms = 0
        for name in fs.children(staging_dir, "part-*"):
            # The file source reads in order of modification time, so each file needs a unique mtime.
            mtime_ms = max(mtime_ms + 1, time.time_ns() // 1_000_000)
            fs.set_time(f"{staging_dir}/{name}", mtime_ms)
            fs.publish(f"{staging_dir}/{name}", f"{self._folder}/{batch_id:09d}-{name}")

    def _without_late_rows(
        self, batch_df: DataFrame, batch_id: int, max_received_at: dt.datetime
    ) -> DataFrame:
        is_late = col("received_at") <= timestamp_ntz_literal(
            max_received_at - self.max_disorder
        )
        if not batch_df.filter(is_late).isEmpty():
            quarantine = TableStore(
                self.store.spark, get_late_rows_folder(self.store, self.table)
            )
            late_count = quarantine.write(
                f"batch={batch_id}", batch_df.filter(is_late)
            ).count()
            log.warning(
                "%d rows of %s came too late and are in %s",
                late_count,
                self.table,
                quarantine.root,
            )
        return batch_df.filter(~is_late)
