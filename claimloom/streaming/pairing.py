"""Stream-stream join of claim headers and charge lines that arrive separately."""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    unix_seconds,
)

from claimloom.functions.dates import as_utc_instant
from claimloom.session import run_concurrently
from claimloom.sources.deliveries import timestamp_ntz_literal
from claimloom.sources.feeds import SOURCE_B
from claimloom.sources.store import TableStore
from claimloom.streaming.arrivals import LandingZone
from claimloom.streaming.ordering import OrderedFeed

PAIRED_LINES_FOLDER = "paired_claim_lines"
MAX_WAIT = dt.timedelta(hours=720)
WATERMARK_DELAY = dt.timedelta(days=1)
# A header with this salt joins only to marker rows, to detect whether it has any matching lines.
MARKER_SALT = -1


def join_headers_and_lines(
    landing_zone: LandingZone,
    store: TableStore,
    max_wait: dt.timedelta = MAX_WAIT,
    watermark_delay: dt.timedelta = WATERMARK_DELAY,
    salts: int = 4,
    lots: int = 2,
) -> DataFrame:
    """Join each claim's headers and lines received within ``max_wait`` of each other and append the result.

    An unmatched header is written with ``has_line`` false once both watermarks pass its join window,
    and rows that can no longer match are evicted from state. Files may land in any order; see
    ``OrderedFeed`` for late data handling. To reduce skew, a claim's lines are hashed into ``salts``
    buckets and its headers into ``lots`` buckets, and each pair of buckets gets its own join key.
    Neither value may change between runs that share an output folder.
    """
    feeds = [
        OrderedFeed(
            landing_zone, store, SOURCE_B.table, watermark_delay, _prepare_headers
        ),
        OrderedFeed(
            landing_zone,
            store,
            SOURCE_B.line_table,
            watermark_delay,
            lambda rows: _prepare_lines(rows, salts, max_wait),
        ),
    ]
    headers, lines = (
        _with_event_time(feed.stream(), side, watermark_delay)
        for feed, side in zip(feeds, ("header", "line"))
    )
    headers = headers.withColumn(
        "header_lot", pmod(F.hash(*headers.columns), lit(lots))
    )
    headers = headers.withColumn(
        "header_salt", explode(sequence(lit(MARKER_SALT), lit(salts - 1)))
    )
    lines = lines.withColumn("lot", explode(sequence(lit(0), lit(lots - 1))))
    key_condition = "header_key = line_key AND header_salt = nvl(salt, 0) AND nvl(header_lot, 0) = lot"
    interval = f"INTERVAL {_format_interval(max_wait)}"
    time_condition = f"line_time >= header_time - {interval} AND line_time <= header_time + {interval}"
    has_line = isnotnull("line_key")
    joined_df = (
        headers.join(lines, expr(f"{key_condition} AND {time_condition}"), "left")
        .filter(has_line != (col("header_salt") == MARKER_SALT))
        .select(
            "patient_id",
            col("header_key").cast("string").alias("claim_number"),
            coalesce(SOURCE_B.served_at, SOURCE_B.created_at)
            .cast("date")
            .alias("claim_date"),
            *SOURCE_B.procedures(),
            has_line.alias("has_line"),
        )
    )
    while True:
        run_concurrently(store.spark, OrderedFeed.catch_up, feeds)
        output_df = replace(landing_zone, poll_interval="").append_into(
            store, PAIRED_LINES_FOLDER, joined_df
        )
        if not landing_zone.poll_interval:
            return output_df
        time.sleep(
            store.spark.sql(f"SELECT INTERVAL {landing_zone.poll_interval}")
            .first()[0]
            .total_seconds()
        )


def send_heartbeat(landing_zone: LandingZone, complete_until: dt.datetime) -> None:
    """Signal that both feeds have delivered everything received before ``complete_until``.

    Watermarks advance only when rows arrive, so an idle feed would hold back unmatched headers
    indefinitely. A heartbeat is a row with no claim id that advances the watermark and is otherwise ignored.
    """
    df = landing_zone.spark.range(1, numPartitions=1).select(
        timestamp_ntz_literal(complete_until).alias("received_at")
    )
    for table in SOURCE_B.tables:
        df.write.mode("append").parquet(landing_zone.path(table))


def _prepare_headers(rows: DataFrame) -> DataFrame:
    return rows.select(
        SOURCE_B.claim_id,
        SOURCE_B.patient.patient_id(),
        SOURCE_B.created_at,
        "received_at",
    )


def _prepare_lines(rows: DataFrame, salts: int, max_wait: dt.timedelta) -> DataFrame:
    """Salt the lines and add marker rows for each claim's first and last line per ``max_wait`` time bucket.

    A header's join window is twice as wide as a bucket, so if it matches any line in a bucket, it
    also matches one of those two markers.
    """
    time_bucket = floor(
        unix_seconds(as_utc_instant("received_at")) / max(max_wait.total_seconds(), 1)
    )
    markers = (
        rows.groupBy(SOURCE_B.claim_id, time_bucket)
        .agg(
            array_distinct(array(F.min("received_at"), F.max("received_at"))).alias(
                "ends"
            )
        )
        .select(
            SOURCE_B.claim_id,
            explode("ends").alias("received_at"),
            lit(MARKER_SALT).alias("salt"),
        )
    )
    salted_lines = rows.withColumn("salt", pmod(F.hash(*rows.columns), lit(salts)))
    return salted_lines.unionByName(markers, allowMissingColumns=True)


def _with_event_time(
    rows: DataFrame, side: str, watermark_delay: dt.timedelta
) -> DataFrame:
    """Add the watermarked ``<side>_time`` and the join key ``<side>_key``, and filter out heartbeats.

    Spark pushes a filter below the watermark unless it references the event time, and infers such
    a filter from a nullable join key. Either would drop heartbeats before they advance the watermark.
    """
    time_column = f"{side}_time"
    claim_id = col(SOURCE_B.claim_id)
    events = rows.withColumn(time_column, as_utc_instant("received_at")).drop(
        "received_at"
    )
    return (
        events.withWatermark(time_column, _format_interval(watermark_delay))
        .filter(claim_id.isNotNull() | isnull(time_column))
        .withColumn(f"{side}_key", coalesce(claim_id, lit(0)))
    )


def _format_interval(duration: dt.timedelta) -> str:
    return f"{int(duration.total_seconds())} seconds"
