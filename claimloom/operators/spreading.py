"""Repartitioning that scales with input size so that each partition fits in memory.

Spark partially aggregates each input split before a shuffle. With mostly unique keys, this saves
nothing and spills the whole split. Repartitioning first keeps the aggregation's partitions small.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame

from claimloom.session import get_shuffle_partitions
from claimloom.sources.files import file_bytes

TASK_BYTES_SETTING = "spark.claimloom.fileBytesPerTask"
# This much Parquet data decodes to about one million code rows.
DEFAULT_TASK_BYTES = 8 * 1024 * 1024
MAX_TASKS = 100_000


def estimate_task_count(*dfs: DataFrame) -> int:
    """Estimate the task count from input file sizes, with the shuffle partition count as a minimum."""
    spark = dfs[0].sparkSession
    bytes_per_task = int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))
    required_tasks = math.ceil(sum(map(file_bytes, dfs)) / bytes_per_task)
    return max(get_shuffle_partitions(spark), min(required_tasks, MAX_TASKS))


def spread(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
    """Repartition by ``partition_cols``. Grouping by these columns or a superset needs no further shuffle."""
    return df.repartition(estimate_task_count(df), *partition_cols)
