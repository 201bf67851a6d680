"""Aggregate counts of 64-bit keys across a corpus and return the totals to the requesting blocks.

A corpus has hundreds of words or shingles per document: too many to shuffle as one row each, and
too skewed to join on. Each block of documents therefore pre-aggregates its keys and sends each distinct
key once, batched in arrays, to the bucket for its hash range. The buckets sum the counts and respond.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimloom.llm.arrays import (
    Columns,
    flatten_lists,
    get_list_offsets,
    build_list_array,
)

FAN_OUT_SETTING = "spark.claimloom.maxFanOut"
DEFAULT_FAN_OUT = 8192

REQUESTS_SCHEMA = "bucket int, block int, offset int, keys array<long>, counts array<int>, labels array<long>"
SUMMED_REQUESTS_SCHEMA = "bucket int, block int, offset int, keys array<long>, counts array<long>, labels array<long>"
RESPONSES_SCHEMA = (
    "block int, places array<int>, counts array<long>, labels array<long>"
)

Responder = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class KeyCounts:
    """Distinct, uniformly distributed 64-bit keys in ascending order, with counts and optional labels."""

    keys: np.ndarray
    counts: np.ndarray
    labels: np.ndarray | None = None

    @classmethod
    def of(cls, keys: np.ndarray) -> KeyCounts:
        return cls(*np.unique(keys, return_counts=True))

    @classmethod
    def of_requests(cls, requests: pa.Table) -> tuple[KeyCounts, np.ndarray]:
        """Return the summed counts and minimum labels, and each flattened request key's index into them."""
        keys, indices = np.unique(
            flatten_lists(requests["keys"]).view(np.uint64), return_inverse=True
        )
        counts = np.bincount(indices, flatten_lists(requests["counts"])).astype(
            np.int64
        )
        labels = flatten_lists(requests["labels"])
        return (
            cls(
                keys,
                counts,
                min_by_group(indices, labels, len(keys)) if len(labels) else None,
            ),
            indices,
        )

    def as_requests(self, num_buckets: int, block_id: int = 0) -> Columns:
        """Build one ``REQUESTS_SCHEMA`` row for each bucket that owns at least one key."""
        bucket_ids = assign_buckets(self.keys, num_buckets)
        bounds = np.flatnonzero(
            np.diff(bucket_ids, prepend=-1, append=num_buckets) != 0
        )
        return {
            "bucket": bucket_ids[bounds[:-1]],
            "block": np.full(len(bounds) - 1, block_id),
            "offset": bounds[:-1],
            "keys": build_list_array(self.keys.view(np.int64), bounds),
            "counts": build_list_array(self.counts, bounds),
            "labels": build_list_array(self.labels, bounds),
        }

    def updated(self, responses: pa.Table) -> KeyCounts:
        """Return a copy updated with the counts and labels in the ``responses`` to its requests."""
        indices = flatten_lists(responses["places"])
        counts = self.counts.astype(np.int64)
        counts[indices] = flatten_lists(responses["counts"])
        if self.labels is None:
            return KeyCounts(self.keys, counts)
        labels = self.labels.copy()
        labels[indices] = flatten_lists(responses["labels"])
        return KeyCounts(self.keys, counts, labels)


@dataclass(frozen=True)
class ShuffleRoute:
    """Routes requests to ``buckets``, directly or via relays that each serve one of ``zones`` hash ranges.

    With n blocks, direct routing splits each block's counts into n arrays, and a key present in every block
    sends n entries to its bucket. Above ``spark.claimloom.maxFanOut`` blocks, each relay pre-aggregates one zone
    for sqrt(n) blocks. This reduces both numbers to sqrt(n), or 5,000 for 100 TB, without changing the totals.
    """

    buckets: int
    zones: int | None = None

    @classmethod
    def between(
        cls, spark: SparkSession, num_blocks: int, num_buckets: int
    ) -> ShuffleRoute:
        fan_out = max(num_blocks, num_buckets)
        if fan_out <= int(spark.conf.get(FAN_OUT_SETTING, str(DEFAULT_FAN_OUT))):
            return cls(num_buckets)
        return cls(num_buckets, math.ceil(math.sqrt(fan_out)))

    def requests(self, key_counts: KeyCounts, block_id: int = 0) -> Columns:
        """Build the ``REQUESTS_SCHEMA`` rows that send a block's key counts over this route."""
        return key_counts.as_requests(self.zones or self.buckets, block_id)

    def deliver(self, requests: DataFrame) -> DataFrame:
        """Route the blocks' requests to the buckets, pre-aggregating them if relays are used."""
        if self.zones is None:
            return requests
        arrow_schema = to_arrow_schema(StructType.fromDDL(SUMMED_REQUESTS_SCHEMA))
        num_buckets = self.buckets

        def pre_aggregate(group):
            summed = KeyCounts.of_requests(group)[0].as_requests(
                num_buckets, group["relay"][0].as_py()
            )
            return pa.Table.from_pydict(summed, arrow_schema)

        return self._by_relay(requests).applyInArrow(
            pre_aggregate, SUMMED_REQUESTS_SCHEMA
        )

    def answers(self, requests: DataFrame, responder: Responder) -> DataFrame:
        """Return ``RESPONSES_SCHEMA`` rows for the blocks, using ``responder`` for the bucket responses.

        A response may only increase the count that a key was sent with.
        """
        responses = responder(self.deliver(requests))
        if self.zones is None:
            return responses
        return (
            self._by_relay(requests)
            .cogroup(responses.groupBy("block"))
            .applyInArrow(_aggregate_shared_keys, RESPONSES_SCHEMA)
        )

    def _by_relay(self, requests: DataFrame) -> GroupedData:
        relay = col("block") % self.zones * self.zones + col("bucket")
        return requests.withColumn("relay", relay).groupBy("relay")


def add_up(requests: DataFrame) -> DataFrame:
    """A ``Responder`` that computes each key's total count and minimum label."""
    return requests.groupBy("bucket").applyInArrow(
        lambda group: _aggregate_shared_keys(group, None), RESPONSES_SCHEMA
    )


def assign_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Assign each unsigned 64-bit key to one of ``num_buckets`` equal-width ranges."""
    return ((keys >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)).view(
        np.int64
    )


def min_by_group(groups: np.ndarray, values: np.ndarray, num_groups: int) -> np.ndarray:
    """Return the minimum of the integer ``values`` in each group."""
    minimums = np.full(num_groups, np.iinfo(np.int64).max)
    np.minimum.at(minimums, groups, values)
    return minimums


def build_response(
    requests: pa.Table,
    key_indices: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray | None = None,
) -> pa.Table:
    """Build ``RESPONSES_SCHEMA`` rows with counts and labels for the flattened request keys at ``key_indices``."""
    request_bounds = get_list_offsets(requests["keys"])
    bounds = np.searchsorted(key_indices, request_bounds)
    sender_indices = key_indices + np.repeat(
        requests["offset"].to_numpy() - request_bounds[:-1], np.diff(bounds)
    )
    responses = {
        "block": requests["block"],
        "places": build_list_array(sender_indices.astype(np.int32), bounds),
        "counts": build_list_array(counts.astype(np.int64), bounds),
        "labels": build_list_array(labels, bounds),
    }
    return pa.table(responses).filter(np.diff(bounds) > 0)


def _aggregate_shared_keys(
    requests: pa.Table, from_buckets: pa.Table | None
) -> pa.Table:
    """Return totals only for keys shared by multiple senders. For other keys, the local count is the total."""
    totals, indices = KeyCounts.of_requests(requests)
    if from_buckets is not None:
        totals = totals.updated(from_buckets)
    shared = np.flatnonzero(totals.counts[indices] > flatten_lists(requests["counts"]))
    labels = None if totals.labels is None else totals.labels[indices[shared]]
    return build_response(requests, shared, totals.counts[indices[shared]], labels)
