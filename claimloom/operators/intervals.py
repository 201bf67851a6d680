"""Sessionization and range joins for date spans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    explode,
    floor,
    sequence,
    unix_date,
)

from claimloom.operators.lookup import Lookup

BUCKET_DAYS = 32


def sessionize_spans(
    spans: DataFrame,
    key: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap_days: int,
) -> DataFrame:
    """Add ``run``, a 1-based session number per key that increments at each gap over ``max_gap_days``.

    Gaps are measured from the running maximum end date, which handles nested spans. Pass one row per
    key and start date, so that window size is bounded by the number of days rather than claims.
    """
    window = Window.partitionBy(*key).orderBy(start_col)
    previous_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_count = count_if(datediff(start_col, "_reached") > max_gap_days).over(window)
    sessionized = spans.withColumn("_reached", previous_max_end).withColumn(
        "run", (gap_count + 1).cast("int")
    )
    return sessionized.drop("_reached")


def join_covering_spans(
    df: DataFrame,
    spans: DataFrame,
    key: Sequence[str],
    date_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Join each row to the spans with the same key that contain ``date_col``, bounds inclusive.

    A date bucket is added to the join key, so each row is compared only with nearby spans
    instead of its key's full history.
    """

    def to_bucket(column: str) -> Column:
        return floor(unix_date(column) / BUCKET_DAYS)

    bucketed_spans = spans.withColumn(
        "_bucket", explode(sequence(to_bucket(start_col), to_bucket(end_col)))
    )
    candidates = Lookup.of(bucketed_spans).join(
        df.withColumn("_bucket", to_bucket(date_col)), [*key, "_bucket"]
    )
    return candidates.filter(col(date_col).between(col(start_col), col(end_col))).drop(
        "_bucket"
    )
