"""Skew-aware many-to-many joins.

A key with many rows on both sides can have a small input but a huge output, which adaptive query
execution does not detect. Its left rows are therefore split into blocks, and each block is joined
to the right rows in a separate task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from claimloom.operators.lookup import Lookup
from claimloom.scratch import checkpoint
from claimloom.session import get_shuffle_partitions

ROWS_PER_TASK = 128


@dataclass(frozen=True)
class SkewedKeys:
    """The values of ``key``, if any, that need multiple blocks. Computed once and reusable across joins."""

    key: str
    blocks: Lookup | None

    @classmethod
    def of(
        cls, df: DataFrame, key: str, rows_per_task: int = ROWS_PER_TASK
    ) -> SkewedKeys:
        block_counts = df.groupBy(key).agg(
            ceil(count("*") / rows_per_task).alias("_blocks")
        )
        skewed_keys = block_counts.filter(isnotnull(key) & (col("_blocks") > 1))
        return cls(key, None if skewed_keys.isEmpty() else Lookup.of(skewed_keys))

    def gather(self, df: DataFrame, tasks: int) -> DataFrame:
        """Repartition ``df`` so that aggregations and joins on the key share one shuffle.

        If any key is skewed, ``df`` is returned unchanged and ``join`` repartitions it instead.
        """
        return df.repartition(tasks, self.key) if self.blocks is None else df

    def join(self, left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        """Perform an inner or left join. ``left`` must be the table passed to ``of``, or derived from it."""
        if self.blocks is None:
            return left.join(right, self.key, how)
        num_blocks = coalesce("_blocks", lit(1))
        # Row IDs are deterministic after a checkpoint, and also spread exact duplicates across blocks.
        hashed = checkpoint(left).withColumn(
            "_block", xxhash64(monotonically_increasing_id())
        )
        salted = self.blocks.join(hashed, self.key, "left").withColumn(
            "_block", pmod("_block", num_blocks)
        )
        block_ids = explode(sequence(lit(0), num_blocks - 1))
        replicated = self.blocks.join(right, self.key, "left").withColumn(
            "_block", block_ids
        )
        tasks = get_shuffle_partitions(left.sparkSession)
        salted, replicated = (
            side.drop("_blocks").repartition(tasks, self.key, "_block")
            for side in (salted, replicated)
        )
        return salted.join(replicated, [self.key, "_block"], how).drop("_block")


def skew_aware_join(
    left: DataFrame, right: DataFrame, key: str, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Inner-join the tables, limiting each task to roughly ``rows_per_task`` left rows per key."""
    return SkewedKeys.of(left, key, rows_per_task).join(left, right)
