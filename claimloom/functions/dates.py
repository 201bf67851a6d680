"""Date parsing and month arithmetic."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_sub,
    day,
    extract,
    hour,
    lit,
    make_timestamp,
    minute,
    month,
    try_to_date,
    weekday,
    when,
    year,
)

ISO_DATE = "yyyy-MM-dd"


def parse_date(text: Column, formats: Sequence[str] = (ISO_DATE,)) -> Column:
    """Parse ``text`` strictly using the first of the numeric ``formats`` that matches, or return null.

    Spark's parsers accept unpadded fields and trailing text, so the input is validated with a regex first.
    Year 0000 is rejected because it is not a valid calendar year.
    """
    candidates = []
    for pattern in formats:
        regex = re.sub(
            "[yMd]", "[0-9]", re.escape(pattern).replace("yyyy", "(?!0000)yyyy")
        )
        date = (
            text.try_cast("date") if pattern == ISO_DATE else try_to_date(text, pattern)
        )
        candidates.append(when(text.rlike(rf"\A{regex}\z"), date))
    return coalesce(*candidates)


def year_month(date: Column | str) -> Column:
    """Return the month as a yyyymm integer."""
    return year(date) * 100 + month(date)


def month_number(date: Column | str) -> Column:
    """Return a month index that increases by one each calendar month."""
    return year(date) * 12 + month(date)


def calendar_months(start: Column | str, end: Column | str) -> Column:
    """Count month boundaries between ``start`` and ``end``. For example, 31 January to 1 February is 1."""
    return month_number(end) - month_number(start)


def whole_months(start: Column | str, end: Column | str) -> Column:
    """Count full months between ``start`` and ``end``. For example, 31 January to 28 February is 0."""
    return calendar_months(start, end) - (day(end) < day(start)).cast("int")


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return date_sub(date, weekday(date))


def as_utc_instant(timestamp_ntz: Column | str) -> Column:
    """Interpret a timezone-naive timestamp as UTC, regardless of the session time zone."""
    date_parts = (year(timestamp_ntz), month(timestamp_ntz), day(timestamp_ntz))
    time_parts = (
        hour(timestamp_ntz),
        minute(timestamp_ntz),
        extract(lit("SECOND"), timestamp_ntz),
    )
    return make_timestamp(*date_parts, *time_parts, lit("UTC"))
