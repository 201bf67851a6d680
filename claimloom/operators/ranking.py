"""Ranking and row numbering that avoid sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, spark_partition_id

from claimloom.operators.lookup import Lookup
from claimloom.scratch import materialize


def add_position_within_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add a zero-based ``position`` within each group, ordered by ``order_cols``.

    Rows are range-partitioned and numbered in parallel, then offset by the group's row count in
    preceding partitions. ``df`` is read twice. The ordering must have no ties, and the group
    columns must not contain nulls.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_key = [*group_cols, "_range"]
    running_count = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    )
    range_counts = partitioned_df.groupBy(*range_key).count()
    offsets = Lookup.of(
        range_counts.select(*range_key, (running_count - col("count")).alias("_offset"))
    )
    local_row_number = row_number().over(
        Window.partitionBy(*range_key).orderBy(*order_cols)
    )
    numbered_df = offsets.join(partitioned_df, range_key).withColumn(
        "position", col("_offset") + local_row_number - 1
    )
    return numbered_df.drop("_range", "_offset")


def rank_by_count(df: DataFrame, count_col: str) -> DataFrame:
    """Add ``rows_above`` and ``sum_above`` over rows with a higher count, and the total ``sum_all``.

    Running sums are computed over a histogram of the counts. Non-negative integers that sum to T
    have at most sqrt(2T) + 1 distinct values, so the histogram stays small for any table.
    """
    histogram = df.groupBy(count_col).agg(
        count("*").alias("_rows"), F.sum(count_col).alias("_sum")
    )
    running_window = Window.orderBy(desc(count_col))
    unbounded_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_stats = histogram.select(
        count_col,
        (F.sum("_rows").over(running_window) - col("_rows")).alias("rows_above"),
        (F.sum("_sum").over(running_window) - col("_sum")).alias("sum_above"),
        F.sum("_sum").over(unbounded_window).alias("sum_all"),
    )
    return Lookup.of(rank_stats).join(df, count_col)


def get_top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group with a one-based ``rank``.

    Spark also applies this window group limit before the shuffle, so large groups are cheap.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)
