"""Load periods for filtering warehouse rows by ingestion time."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit


@dataclass(frozen=True)
class LoadPeriod:
    """A ``received_at`` range from ``since`` (inclusive) to ``before`` (exclusive); None means unbounded."""

    since: dt.date | None = None
    before: dt.date | None = None

    def select(self, df: DataFrame) -> DataFrame:
        if self.since is not None:
            df = df.filter(col("received_at") >= timestamp_ntz_literal(self.since))
        if self.before is not None:
            df = df.filter(col("received_at") < timestamp_ntz_literal(self.before))
        return df

    def bounds(self) -> list[str]:
        """Return both bounds as chronologically sortable ISO 8601 strings, for use in table metadata."""
        endpoints = (self.since or dt.datetime.min, self.before or dt.datetime.max)
        return [_to_datetime(endpoint).isoformat() for endpoint in endpoints]


def timestamp_ntz_literal(value: dt.date) -> Column:
    """Build a literal for comparing with ``received_at``, independent of the session time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def split_into_load_periods(cutoffs: Iterable[dt.date]) -> list[LoadPeriod]:
    """Return consecutive periods split at ``cutoffs``. The first and last are open-ended, so no row is missed."""
    return [
        LoadPeriod(since, before)
        for since, before in pairwise([None, *sorted(set(cutoffs)), None])
    ]


def _to_datetime(value: dt.date) -> dt.datetime:
    return dt.datetime.fromisoformat(value.isoformat())
