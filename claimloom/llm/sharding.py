"""Shard records using a fixed number of virtual slots.

Records are assigned to slots by text hash, so duplicates are co-located. A small versioned map assigns
each slot to a shard. Rebalancing updates that map, and only records in reassigned slots move.
"""

from __future__ import annotations

import heapq
import json
import re
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    explode,
    expr,
    get,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from claimloom.operators.lookup import Lookup
from claimloom.scratch import materialize, new_scratch_path
from claimloom.session import get_shuffle_partitions
from claimloom.sources.files import FileSystem

UNASSIGNED = -1
# Each shard is split into this many runs, numbered in parallel, so that no task sorts a whole shard.
RUNS_PER_SHARD = 1024
# Duplicate rows are collapsed to a count before sorting, then exploded in chunks of this size.
ROWS_PER_EXPLODE_CHUNK = 10_000


@dataclass(frozen=True)
class SlotMap:
    """A slot-to-shard mapping, where ``owners[slot]`` is the slot's shard.

    ``spread`` lists skewed slots that hold too many duplicates to be balanced. Records that hash to
    these slots are redistributed across all slots by id instead.
    """

    version: int
    shards: int
    owners: tuple[int, ...]
    spread: tuple[int, ...] = ()

    def slot(self) -> Column:
        """Return a record's virtual slot, computed from the doc_id and text columns."""
        num_slots = lit(len(self.owners))
        by_text, by_id = (
            pmod(xxhash64(key), num_slots).cast("int") for key in ("text", "doc_id")
        )
        return (
            when(by_text.isin(*self.spread), by_id).otherwise(by_text)
            if self.spread
            else by_text
        )

    def shard(self) -> Column:
        """Return a record's shard, computed from the doc_id and text columns."""
        return get(expr(f"array({', '.join(map(str, self.owners))})"), self.slot())

    def loads(self, slot_bytes: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, slot_bytes, self.shards)

    def rebalanced(
        self, slot_bytes: np.ndarray, shards: int, tolerance: float
    ) -> SlotMap:
        """Return a map for ``shards`` shards, moving slots only off overloaded or removed shards."""
        owners = np.where(np.array(self.owners) < shards, self.owners, UNASSIGNED)
        loads = np.bincount(owners + 1, slot_bytes, shards + 1)[1:]
        target_load = slot_bytes.sum() / shards
        overloaded = loads > target_load * (
            1 if loads.min() < target_load * (1 - tolerance) else 1 + tolerance
        )
        largest_first = np.argsort(-slot_bytes, kind="stable")[
            : np.count_nonzero(slot_bytes)
        ]
        for slot in largest_first:
            owner = owners[slot]
            if (
                owner != UNASSIGNED
                and overloaded[owner]
                and slot_bytes[slot] <= loads[owner] - target_load
            ):
                loads[owner] -= slot_bytes[slot]
                owners[slot] = UNASSIGNED

        load_heap = sorted(zip(loads, range(shards)))
        for slot in largest_first[owners[largest_first] == UNASSIGNED]:
            load, owners[slot] = load_heap[0]
            heapq.heapreplace(load_heap, (load + slot_bytes[slot], owners[slot]))
        empty_slots = np.flatnonzero(owners == UNASSIGNED)
        owners[empty_slots] = np.arange(len(empty_slots)) % shards
        return replace(self, shards=shards, owners=tuple(owners.tolist()))


class SlotMapStore:
    """All versions of a slot map, as JSON files in ``folder`` or else below ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.folder = (folder or new_scratch_path(spark)).rstrip("/")
        self._files = FileSystem(spark, self.folder)

    def versions(self) -> list[int]:
        matches = (
            re.fullmatch(r"slots-v(\d+)\.json", name)
            for name in self._files.children(self.folder)
        )
        return sorted(int(match[1]) for match in matches if match)

    def read(self, version: int) -> SlotMap:
        saved = json.loads(self._files.read_text(self._path(version)))
        return SlotMap(
            saved["version"],
            saved["shards"],
            tuple(saved["owners"]),
            tuple(saved["spread"]),
        )

    def balance(
        self,
        documents: DataFrame,
        shards: int,
        num_slots: int = 4096,
        tolerance: float = 0.01,
    ) -> SlotMap:
        """Rebalance the latest map for ``documents`` (doc_id, text), saving a new version if it changed.

        Shards are balanced by byte size within ``tolerance``, as far as individual record sizes allow.
        ``num_slots`` is fixed by the first version. Ties go to the lowest slot and shard number. If there
        are no records, slots are assigned round-robin.
        """
        versions = self.versions()
        current = (
            self.read(versions[-1])
            if versions
            else SlotMap(0, shards, (UNASSIGNED,) * num_slots)
        )
        if not 1 <= shards <= len(current.owners):
            raise ValueError(f"there can be 1 to {len(current.owners)} shards")
        updated = _rebalance_slot_map(current, documents, shards, tolerance)
        if updated == current:
            return current
        updated = replace(updated, version=current.version + 1)
        self._files.create_text(
            self._path(updated.version), json.dumps(asdict(updated))
        )
        return updated

    def _path(self, version: int) -> str:
        return f"{self.folder}/slots-v{version:06d}.json"


def record_size() -> Column:
    """Return the text's size in UTF-8 bytes (0 if null), plus one byte for a separator."""
    return coalesce(octet_length("text").cast("long"), lit(0)) + 1


def build_shard_manifest(documents: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Return doc_id, size, text_crc32, virtual_slot, shard and position (consecutive from 0 per shard).

    Produces one row per row of ``documents`` (doc_id, text; other columns are ignored). Positions are
    ordered by a hash of the id to scatter duplicates. Null text is treated as empty, text is never
    truncated, and rows with null or duplicate ids each get their own position.
    """
    records = documents.select(
        "doc_id",
        record_size().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        slot_map.slot().alias("virtual_slot"),
        slot_map.shard().alias("shard"),
    )
    record_counts = materialize(records.groupBy(*records.columns).count())
    runs = record_counts.withColumn(
        "run", pmod(xxhash64("doc_id", "text_crc32"), lit(RUNS_PER_SHARD))
    )
    run_lengths = runs.groupBy("shard", "run").agg(F.sum("count").alias("count"))
    run_starts = run_lengths.select(
        "shard", "run", _exclusive_running_count(["shard"], ["run"]).alias("start")
    )
    offset_in_run = _exclusive_running_count(
        ["shard", "run"], ["doc_id", "text_crc32", "size", "virtual_slot"]
    )
    with_offsets = Lookup.of(run_starts).join(
        runs.withColumn("in_run", offset_in_run), ["shard", "run"]
    )
    return _explode_counts(with_offsets, col("start") + col("in_run")).select(
        *records.columns, "position"
    )


def write_shards(documents: DataFrame, slot_map: SlotMap, output_dir: str) -> None:
    """Write ``documents`` as Parquet partitioned by ``shard`` to ``output_dir``, which must not exist.

    Any existing ``shard`` column is replaced. Large shards are written by multiple tasks.
    """
    sharded = documents.withColumn("shard", slot_map.shard())
    sharded.hint("rebalance", "shard").write.parquet(
        output_dir, mode="errorifexists", partitionBy="shard"
    )


def _exclusive_running_count(
    partition_cols: list[str], order_cols: list[str]
) -> Column:
    """Sum ``count`` over the preceding rows of the window partition. The ordering must have no ties."""
    return F.sum("count").over(
        Window.partitionBy(*partition_cols).orderBy(*order_cols)
    ) - col("count")


def _explode_counts(df: DataFrame, first: Column) -> DataFrame:
    """Repeat each row ``count`` times, adding a ``position`` that increments from ``first``."""
    last = first + col("count") - 1
    chunk_size = lit(ROWS_PER_EXPLODE_CHUNK).cast("long")
    return (
        df.withColumn("stretch", explode(sequence(first, last, chunk_size)))
        .repartition(get_shuffle_partitions(df.sparkSession), "shard", "stretch")
        .withColumn(
            "position",
            explode(sequence("stretch", least(last, col("stretch") + chunk_size - 1))),
        )
    )


def _rebalance_slot_map(
    slot_map: SlotMap, documents: DataFrame, shards: int, tolerance: float
) -> SlotMap:
    """Rebalance the map, spreading skewed slots only if that is significantly better than moving them whole."""
    slot_bytes = _sum_bytes_per_slot(documents, slot_map)
    rebalanced_map = slot_map.rebalanced(slot_bytes, shards, tolerance)
    target_load = slot_bytes.sum() / shards
    max_load = rebalanced_map.loads(slot_bytes).max()
    skewed_slots = np.flatnonzero(
        slot_bytes > max(tolerance * target_load, 4 * slot_bytes.mean())
    ).tolist()
    if max_load <= (1 + tolerance) * target_load or not skewed_slots:
        return rebalanced_map
    spread_map = replace(
        slot_map, spread=tuple(sorted({*slot_map.spread, *skewed_slots}))
    )
    spread_bytes = _sum_bytes_per_slot(documents, spread_map)
    spread_map = spread_map.rebalanced(spread_bytes, shards, tolerance)
    return (
        spread_map
        if spread_map.loads(spread_bytes).max() < max_load - tolerance * target_load / 2
        else rebalanced_map
    )


def _sum_bytes_per_slot(documents: DataFrame, slot_map: SlotMap) -> np.ndarray:
    slot_bytes = np.zeros(len(slot_map.owners), np.int64)
    for slot, size in (
        documents.groupBy(slot_map.slot()).agg(F.sum(record_size())).collect()
    ):
        slot_bytes[slot] = size
    return slot_bytes
