"""Candidate blocking for the similarity join, with no false negatives.

1. A prefilter counts each set's smallest hashes and drops sets that overlap too little with any other.
2. Identical sets are deduplicated, keeping the smallest doc_id.
3. The remaining sets rank their shingles by document frequency. Similar sets share one of their rarest
   shingles, so each set joins one *canopy* per rare shingle, keyed by the smallest doc_id containing it.
   Boilerplate ranks last, so it does not generate candidates.
"""

from __future__ import annotations

import hashlib
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    first,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from claimloom.llm.arrays import (
    Columns,
    flatten_lists,
    get_list_offsets,
    build_list_array,
)
from claimloom.llm.blocks import Block, BlockedTable
from claimloom.llm.shingles import Similarity
from claimloom.llm.tallies import KeyCounts, min_by_group
from claimloom.llm.words import mix64, segment_sum
from claimloom.operators.lookup import salted_join
from claimloom.scratch import materialize, drop_materialized

SETS_SCHEMA = "doc_id long, n_shingles long, digest binary, shingles array<long>"
MEMBERS_SCHEMA = "canopy long, doc_id long, n_shingles long, largest_partner long, shingles array<long>"
# Each query scans every set in its chunk, so this limit bounds task runtime.
SETS_PER_CHUNK = 128
# Per-set overhead, in shingles, when sizing chunks. Leaves headroom for skew in hash-assigned chunks.
SET_OVERHEAD = 100


def prefilter_shingle_sets(documents: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each document's set size, digest and shingles as ``SETS_SCHEMA`` rows.

    The shingle array is empty if the document cannot match any other. Each set emits a prefix of its
    smallest hashes: the maximum number a match could be missing, plus a margin. For two similar sets,
    both prefixes contain their k smallest common hashes, where k is the smaller margin.
    """

    def get_margin(sizes: np.ndarray) -> np.ndarray:
        return sizes // 10 + 1

    def get_prefix_keys(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.array([len(shingles) for shingles in sets])
        prefix_lengths = np.minimum(
            sizes, sizes - similarity.least_overlap(sizes) + get_margin(sizes)
        )
        prefixes = np.concatenate(
            [shingles[:length] for shingles, length in zip(sets, prefix_lengths)]
        )
        return mix64(prefixes), np.append(0, np.cumsum(prefix_lengths))

    def prefilter_block(block: Block) -> Columns:
        sets = similarity.shingle_sets(block.texts())
        sizes = np.array([len(shingles) for shingles in sets])
        keys, offsets = get_prefix_keys(sets)
        shared_counts = segment_sum(block.totals("posted", keys) > 1, offsets)
        is_candidate = shared_counts >= get_margin(similarity.least_overlap(sizes))
        retained = np.concatenate(
            [
                shingles if keep else shingles[:0]
                for shingles, keep in zip(sets, is_candidate)
            ]
        )
        return {
            "doc_id": block.rows["doc_id"],
            "n_shingles": sizes,
            "digest": [
                hashlib.sha256(shingles).digest()[:16] if len(shingles) else None
                for shingles in sets
            ],
            "shingles": build_list_array(
                retained.view(np.int64), np.append(0, np.cumsum(sizes * is_candidate))
            ),
        }

    blocks = BlockedTable.of(
        documents.select(col("doc_id").cast("long"), "text")
    ).counted(
        "posted",
        lambda block: KeyCounts.of(
            get_prefix_keys(similarity.shingle_sets(block.texts()))[0]
        ),
    )
    return materialize(blocks.map(prefilter_block, SETS_SCHEMA), free_shuffles=True)


def build_canopy_members(
    sets: DataFrame, similarity: Similarity, chunk_shingles: int
) -> DataFrame:
    """Return the ``MEMBERS_SCHEMA`` rows that have a candidate match in their canopy.

    Adds the columns slack, chunk, chunks and centre. Slack is how much larger a matching set may be,
    and is non-negative for the smaller set of a similar pair. The centre is the member with the most
    slack, which among near-duplicates is the least modified one.
    """
    distinct_sets = (
        sets.filter("doc_id IS NOT NULL AND size(shingles) > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), first("shingles").alias("shingles"))
    )
    distinct_sets = materialize(distinct_sets.drop("digest"), free_shuffles=True)
    blocks = BlockedTable.of(distinct_sets, "shingles").counted(
        "holders", lambda block: _holders(block)[0]
    )
    members = materialize(
        blocks.map(lambda block: _assign_canopies(block, similarity), MEMBERS_SCHEMA),
        free_shuffles=True,
    )

    slack = col("largest_partner") - col("n_shingles")
    canopy_stats = members.groupBy("canopy").agg(
        count("*").alias("size"),
        F.min(when(slack >= 0, col("n_shingles"))).alias("smallest"),
        F.max(struct(slack, "doc_id"))["doc_id"].alias("centre"),
        required_chunk_count(chunk_shingles).alias("chunks"),
    )
    chunked_members = (
        salted_join(members, canopy_stats.filter("size > 1"), ["canopy"], "inner")
        .filter("largest_partner >= smallest")
        .withColumns({"slack": slack, "chunk": pmod(xxhash64("doc_id"), col("chunks"))})
    )
    chunked_members = materialize(
        chunked_members.drop("size", "smallest"), free_shuffles=True
    )
    drop_materialized(distinct_sets, members)
    return chunked_members


def required_chunk_count(chunk_shingles: int) -> Column:
    """Compute the number of chunks a group of sets needs. A set counts as at most half a chunk."""
    by_size = (
        F.sum(least(col("n_shingles") + SET_OVERHEAD, lit(chunk_shingles // 2)))
        / chunk_shingles
    )
    return ceil(greatest(by_size, count("*") / SETS_PER_CHUNK))


def _holders(block: Block) -> tuple[KeyCounts, np.ndarray]:
    """Return the block's shingle counts, each labelled with its smallest doc_id, and the inverse indices."""
    shingles = block.rows["shingles"]
    doc_ids = np.repeat(
        block.rows["doc_id"].to_numpy(), np.diff(get_list_offsets(shingles))
    )
    keys, inverse, counts = np.unique(
        flatten_lists(shingles).view(np.uint64), return_inverse=True, return_counts=True
    )
    return KeyCounts(keys, counts, min_by_group(inverse, doc_ids, len(keys))), inverse


def _assign_canopies(block: Block, similarity: Similarity) -> Columns:
    """Assign each set to the canopies of its rarest shingles.

    A pair is compared in the canopy of its rarest common shingle, whose rank bounds the overlap.
    """
    block_counts, inverse = _holders(block)
    corpus_counts = block.answer("holders", block_counts)
    doc_freqs = corpus_counts.counts[inverse]
    offsets = get_list_offsets(block.rows["shingles"])
    canopies, max_match_sizes = [], []
    for start, end in pairwise(offsets):
        size = end - start
        by_frequency = start + np.argsort(doc_freqs[start:end], kind="stable")
        prefix = by_frequency[: size - similarity.least_overlap(size) + 1]
        singleton_count = np.count_nonzero(doc_freqs[prefix] == 1)
        canopy_ids, ranks = np.unique(
            corpus_counts.labels[inverse[prefix[singleton_count:]]], return_index=True
        )
        canopies.append(canopy_ids)
        max_match_sizes.append(
            similarity.largest_partner(size, size - singleton_count - ranks)
        )
    rows = np.repeat(np.arange(len(canopies)), [len(ids) for ids in canopies])
    shared = np.flatnonzero(doc_freqs > 1)
    return {
        "canopy": np.concatenate(canopies),
        "doc_id": block.rows["doc_id"].take(rows),
        "n_shingles": np.diff(offsets)[rows],
        "largest_partner": np.concatenate(max_match_sizes),
        "shingles": build_list_array(
            flatten_lists(block.rows["shingles"])[shared], shared.searchsorted(offsets)
        ).take(rows),
    }
