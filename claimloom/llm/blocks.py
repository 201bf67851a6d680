"""Process a corpus with NumPy in size-bounded blocks that can request corpus-wide counts."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimloom.llm.arrays import Columns
from claimloom.llm.tallies import (
    REQUESTS_SCHEMA,
    Responder,
    ShuffleRoute,
    KeyCounts,
    add_up,
)
from claimloom.operators.lookup import Lookup
from claimloom.scratch import compute_metrics, materialize
from claimloom.session import get_shuffle_partitions
from claimloom.shipping import ship_package

BLOCK_BYTES_SETTING = "spark.claimloom.blockBytes"
DEFAULT_BLOCK_BYTES = 4 * 1024 * 1024
ROW_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class Block:
    """A batch of rows and the responses to its requests."""

    rows: pa.Table
    answers: pa.Table | None = None

    def texts(self) -> list[bytes]:
        """Return the ``text`` column as UTF-8 bytes, replacing nulls with empty byte strings."""
        return [
            text or b""
            for text in self.rows["text"].cast(pa.large_binary()).to_pylist()
        ]

    def answer(self, topic: str, local_counts: KeyCounts) -> KeyCounts:
        """Return the key counts this block sent, updated with corpus-wide counts and minimum labels."""
        return local_counts.updated(
            self.answers.filter(pc.equal(self.answers["topic"], topic))
        )

    def totals(self, topic: str, keys: np.ndarray) -> np.ndarray:
        """Return the corpus-wide count of each key. The block must have sent ``KeyCounts.of(keys)``."""
        unique_keys, inverse, counts = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        return self.answer(topic, KeyCounts(unique_keys, counts)).counts[inverse]


@dataclass(frozen=True)
class BlockedTable:
    """A table that tasks process as ``Block``s of about ``spark.claimloom.blockBytes``.

    Until the first request, blocks are sliced from the scan without a shuffle. After that, rows are
    hash-partitioned into blocks by ID and content, so a block has the same keys when it is reread or
    recomputed after executor loss. The rows are shuffled once, however often they are read.
    Duplicate rows share a hash, so those that would overflow a block are salted with a unique ID
    and materialized to keep their block assignment stable.
    """

    rows: DataFrame
    content: str
    count: int | None = None
    answers: DataFrame | None = None

    @classmethod
    def of(cls, df: DataFrame, content_column: str = "text") -> BlockedTable:
        """Wrap ``df``, estimating row sizes from ``content_column``, a string or numeric array column."""
        ship_package(df.sparkSession)
        is_array = dict(df.dtypes)[content_column].startswith("array")
        size: Column = (
            array_size(content_column).cast("long") * 8
            if is_array
            else octet_length(content_column)
        )
        row_bytes = coalesce(size.cast("long"), lit(0)) + ROW_OVERHEAD_BYTES
        return cls(df.withColumn("_bytes", row_bytes), content_column)

    def needed(self) -> int:
        """Return the number of blocks needed to hold the rows. This triggers a table scan."""
        return self._blocks_for(
            compute_metrics(self.rows, size=F.sum("_bytes"))["size"]
        )

    def map(
        self, func: Callable[[Block], Columns], schema: str | StructType
    ) -> DataFrame:
        """Apply ``func`` to each block and combine the columns it returns into a DataFrame."""
        spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        arrow_schema = to_arrow_schema(spark_schema)
        block_bytes = self._block_bytes()

        def process_block(rows, responses):
            return pa.Table.from_pydict(
                dict(func(Block(rows, responses))), arrow_schema
            )

        def process_batches(batches):
            for batch in batches:
                for rows in _split_batch(batch, block_bytes):
                    yield from process_block(rows, None).to_batches()

        if self.count is None:
            return self.rows.mapInArrow(process_batches, spark_schema)
        grouped = self.rows.groupBy("_block")
        if self.answers is None:
            return grouped.applyInArrow(
                lambda rows: process_block(rows, None), spark_schema
            )
        return grouped.cogroup(self.answers.groupBy("block")).applyInArrow(
            process_block, spark_schema
        )

    def gathered(
        self, count_keys: Callable[[Block], KeyCounts], num_buckets: int
    ) -> DataFrame:
        """Shuffle each block's key counts into buckets. ``num_buckets`` should be at least the block count."""
        route = ShuffleRoute.between(self.rows.sparkSession, num_buckets, num_buckets)
        requests = self.map(
            lambda block: route.requests(count_keys(block)), REQUESTS_SCHEMA
        )
        # A retried task may split its rows into different blocks, so identify them all by partition ID.
        return route.deliver(requests.withColumn("block", spark_partition_id()))

    def counted(
        self, topic: str, count_keys: Callable[[Block], KeyCounts]
    ) -> BlockedTable:
        """Attach the corpus-wide counts of each block's keys under ``topic``."""
        return self.asked(topic, count_keys, add_up)

    def asked(
        self,
        topic: str,
        count_keys: Callable[[Block], KeyCounts],
        responder: Responder,
        num_buckets: int | None = None,
    ) -> BlockedTable:
        """Like ``counted``, but ``responder`` maps ``REQUESTS_SCHEMA`` rows to ``RESPONSES_SCHEMA`` rows."""
        blocks = self.fixed()
        route = ShuffleRoute.between(
            self.rows.sparkSession, blocks.count, num_buckets or blocks.count
        )
        requests = blocks.map(
            lambda block: route.requests(
                count_keys(block), block.rows["_block"][0].as_py()
            ),
            REQUESTS_SCHEMA,
        )
        responses = route.answers(requests, responder).withColumn("topic", lit(topic))
        return replace(
            blocks,
            answers=(
                responses if self.answers is None else self.answers.union(responses)
            ),
        )

    def fixed(self) -> BlockedTable:
        """Hash-partition the rows into a known ``count`` of blocks that are stable across reads."""
        if self.count is not None:
            return self
        df = self.rows.withColumn("_hash", xxhash64("doc_id", self.content))
        is_skewed = F.sum("_bytes") - F.max("_bytes") > self._block_bytes()
        hash_stats = df.groupBy("_hash").agg(
            F.sum("_bytes").alias("size"), is_skewed.alias("overfills")
        )
        metrics = compute_metrics(
            hash_stats, size=F.sum("size"), overfilled=bool_or("overfills")
        )
        if metrics["overfilled"]:
            df = _salt_skewed_hashes(
                df, Lookup.of(hash_stats.where("overfills").select("_hash"))
            )
        num_blocks = max(
            self._blocks_for(metrics["size"]), get_shuffle_partitions(df.sparkSession)
        )
        block_id = pmod("_hash", lit(num_blocks)).cast("int")
        return replace(
            self, rows=df.withColumn("_block", block_id).drop("_hash"), count=num_blocks
        )

    def _blocks_for(self, total_bytes: int | None) -> int:
        return math.ceil((total_bytes or 0) / self._block_bytes())

    def _block_bytes(self) -> int:
        return int(
            self.rows.sparkSession.conf.get(
                BLOCK_BYTES_SETTING, str(DEFAULT_BLOCK_BYTES)
            )
        )


def _salt_skewed_hashes(df: DataFrame, hot_keys: Lookup) -> DataFrame:
    """Give each row whose hash is in ``hot_keys`` its own hash, materialized so that it stays stable."""
    salted_df = hot_keys.join(df, "_hash", "left_semi").withColumn(
        "_hash", xxhash64(monotonically_increasing_id())
    )
    return hot_keys.join(df, "_hash", "left_anti").unionByName(materialize(salted_df))


def _split_batch(batch: pa.RecordBatch, block_bytes: int) -> Iterator[pa.Table]:
    block_ids = np.cumsum(batch["_bytes"].to_numpy()) // block_bytes
    for start, end in pairwise(
        np.flatnonzero(np.diff(block_ids, prepend=-1, append=-1))
    ):
        yield pa.Table.from_batches([batch[start:end]])
