"""Maintain the current version of each claim by upserting resent and corrected rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    isnotnull,
    lit,
    md5,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from claimloom.operators.lookup import Lookup
from claimloom.operators.spreading import spread, estimate_task_count
from claimloom.scratch import compute_metrics
from claimloom.session import run_concurrently
from claimloom.sources.deliveries import split_into_load_periods
from claimloom.sources.feeds import SOURCE_A
from claimloom.sources.files import TableFiles
from claimloom.sources.store import TableStore
from claimloom.sources.warehouse import Warehouse

CURRENT_TABLE = "current_claims"
LOAD_TIMES_TABLE = "claim_load_times"
QUARANTINE_TABLE = "unkeyed_claims"
CLAIM_KEY = ["patient_id", "claim_number"]
# A claim's current version is the row that sorts highest on these columns, with nulls sorting lowest.
PRECEDENCE_COLUMNS = ["received_at", "claim_date", "npi", "primary_diagnosis"]


def upsert_delivery(
    claim_record: DataFrame, store: TableStore, metadata: dict | None = None
) -> None:
    """Upsert a delivery into the current claims table and quarantine rows with a null key.

    Only the delivered claims are written. Deliveries may arrive out of order, overlap or be replayed,
    because versions are counted from a table of each claim's distinct load times.
    """
    source_columns = [
        name for name in claim_record.columns if name != SOURCE_A.claim_id
    ]
    claims = SOURCE_A.standardise(claim_record, *source_columns)
    has_key = isnotnull("patient_id") & isnotnull("claim_number")
    keyed = claims.filter(has_key)
    versions = spread(
        keyed.select(*CLAIM_KEY, "received_at"), *CLAIM_KEY, "received_at"
    ).distinct()
    unkeyed = claims.filter(~has_key).withColumn(
        "row_digest", md5(to_json(struct("*")))
    )
    upserts = [
        (LOAD_TIMES_TABLE, versions, versions.columns),
        (QUARANTINE_TABLE, unkeyed, ["row_digest"]),
    ]
    run_concurrently(store.spark, lambda args: store.upsert(*args), upserts)

    candidates = keyed.withColumn("is_whole", lit(True))
    if store.has(CURRENT_TABLE):
        candidates = candidates.unionByName(_read_existing_versions(keyed, store))
    payload_columns = [
        name for name in claims.columns if name not in CLAIM_KEY + PRECEDENCE_COLUMNS
    ]
    current = (
        candidates.repartition(estimate_task_count(keyed), *CLAIM_KEY)
        .groupBy(*CLAIM_KEY)
        .agg(
            F.max(
                when(col("is_whole"), struct(*PRECEDENCE_COLUMNS, *payload_columns))
            ).alias("winner"),
            size(collect_set("received_at")).cast("long").alias("version_count"),
        )
        .select(*CLAIM_KEY, "winner.*", "version_count")
    )
    store.upsert(
        CURRENT_TABLE, current, CLAIM_KEY, note=metadata or store.note(CURRENT_TABLE)
    )


def _read_existing_versions(incoming: DataFrame, store: TableStore) -> DataFrame:
    """Read the stored full rows (``is_whole``) and load-time-only rows of redelivered claims.

    Claims are matched by key hash, so the stored tables are only scanned. Superseded rows are outranked
    again, and a false positive brings all of its versions, so that claim is left unchanged.
    """
    key_hash = xxhash64(*CLAIM_KEY).alias("key_hash")
    existing = (
        store.read_with_replaced(CURRENT_TABLE)
        .drop("version_count")
        .withColumn("is_whole", lit(True))
    )
    num_partitions = estimate_task_count(existing)
    old_keys, new_keys = (
        df.select(key_hash).repartition(num_partitions, "key_hash")
        for df in (existing, incoming)
    )
    resent_keys = Lookup.of(old_keys.join(new_keys, "key_hash", "left_semi").distinct())
    versions = existing.unionByName(
        store.read_with_replaced(LOAD_TIMES_TABLE), allowMissingColumns=True
    )
    return resent_keys.prefilter(versions.select("*", key_hash), ["key_hash"]).drop(
        "key_hash"
    )


def claim_version_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_patches: bool = False,
) -> DataFrame:
    """Incrementally update the current source A claims table, with one batch per load year.

    Every file added or modified since the last run is ingested, regardless of its load times.
    ``keep_patches`` skips the final compaction, so the changes are visible only through ``TableStore``.
    """
    store = TableStore(spark, output_dir)
    files = TableFiles.of(Warehouse.from_folder(spark, data_dir)[SOURCE_A.table])
    _, incoming = files.split(store.note(CURRENT_TABLE).get("files", []))
    years = sorted(
        compute_metrics(incoming, years=collect_set(F.year("received_at")))["years"]
    )
    if years or not store.has(CURRENT_TABLE):
        for period in split_into_load_periods(
            dt.date(year, 1, 1) for year in years[1:]
        ):
            upsert_delivery(
                period.select(incoming),
                store,
                None if period.before else {"files": files.stamps},
            )
    current = (
        store.read(CURRENT_TABLE) if keep_patches else store.consolidate(CURRENT_TABLE)
    )
    return current.select(
        *CLAIM_KEY,
        "claim_date",
        "npi",
        "primary_diagnosis",
        "received_at",
        "version_count",
    )
