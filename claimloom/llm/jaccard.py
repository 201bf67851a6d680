"""An exact self-join of documents on the Jaccard similarity of their word shingles.

An inverted index over the whole corpus would not fit in memory, so candidate documents are first
grouped into canopies, and each canopy is split into chunks of bounded size. Each task indexes a chunk
and uses T-occurrence search to find the sets that reach the required overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from claimloom.llm.arrays import flatten_lists, get_list_offsets
from claimloom.llm.canopies import (
    build_canopy_members,
    required_chunk_count,
    prefilter_shingle_sets,
)
from claimloom.llm.divide_skip import InvertedIndex
from claimloom.llm.shingles import Similarity
from claimloom.operators.components import connected_components
from claimloom.operators.lookup import salted_join
from claimloom.scratch import materialize, drop_materialized


def find_similarity_components(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    chunk_shingles: int = 500_000,
) -> DataFrame:
    """Return doc_id, n_shingles and component_id, the smallest id in the document's connected component.

    There is one output row per row of ``documents`` (doc_id, text; other columns are ignored), so
    duplicate rows are preserved. Texts are never truncated. A row with a null id matches only identical
    sets, and an id with several texts may merge their components.

    Pairs already known to be connected are never compared, so a group of near-duplicates costs about one
    comparison per member. ``chunk_shingles`` bounds the memory per search and does not affect the result.
    """
    sets = prefilter_shingle_sets(documents, similarity)
    members = build_canopy_members(sets, similarity, chunk_shingles)
    edges = _find_spanning_edges(members, similarity, chunk_shingles)
    components = connected_components(edges).select(
        col("node").alias("first_id"), "component"
    )
    distinct_sets = _group_identical_sets(sets).join(components, "first_id", "left")
    labelled = salted_join(
        sets.drop("shingles"), distinct_sets, ["digest"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("component", "first_id", "doc_id").alias("component_id"),
    )
    result = materialize(labelled, free_shuffles=True)
    drop_materialized(sets, members)
    return result


def find_similar_pairs(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    chunk_shingles: int = 500_000,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a mapping from each document to its set.

    Pairs are (first_id, other_id, jaccard), each listed once with the smaller id first. A set is
    identified by its smallest doc_id. The mapping is (doc_id, first_id, n_links), where n_links counts
    all matching rows, including exact duplicates.

    Null ids and duplicate rows are handled as in ``find_similarity_components``. Prefer that function if
    only the groups matter, because n near-duplicates can produce n^2 / 2 pairs.
    """
    sets = prefilter_shingle_sets(documents, similarity)
    members = build_canopy_members(sets, similarity, chunk_shingles).withColumn(
        "root", col("doc_id")
    )
    matches = _pair_queries_with_chunks(members, members, chunk_shingles).applyInArrow(
        lambda table: ChunkSearch(table, similarity).links(),
        "first_id long, other_id long, jaccard double",
    )
    pairs = materialize(matches.distinct())
    return pairs, _map_documents_to_sets(sets, pairs)


class ChunkSearch:
    """Matches a chunk's ``is_query`` members against its ``is_indexed`` members."""

    def __init__(self, members: pa.Table, similarity: Similarity):
        members = members.sort_by(
            [(name, "descending") for name in ("is_indexed", "slack", "doc_id")]
        )
        self._similarity = similarity
        self._index = InvertedIndex(
            flatten_lists(members["shingles"]), get_list_offsets(members["shingles"])
        )
        self._canopy = members["canopy"]
        self._ids = members["doc_id"].to_numpy()
        self._sizes = members["n_shingles"].to_numpy()
        self._largest_partners = members["largest_partner"].to_numpy()
        self._is_indexed = members["is_indexed"].to_numpy()
        self._queries = np.flatnonzero(members["is_query"].to_numpy())
        self._known_roots = members["root"].to_numpy()

    def roots(self) -> pa.Table:
        """Return the root of each member's component, preferring the member with the most slack as root."""
        roots = self._known_roots.copy()
        for query in self._queries:
            candidate_mask = self._is_indexed & (roots != roots[query])
            candidate_mask[query:] = False
            for neighbour, _ in self._partners(query, candidate_mask):
                merged_mask = (roots == roots[query]) | (roots == roots[neighbour])
                roots[merged_mask] = roots[merged_mask.argmax()]
                candidate_mask &= ~merged_mask
        return pa.table({"canopy": self._canopy, "doc_id": self._ids, "root": roots})

    def links(self) -> pa.Table:
        """Return all similar pairs of a query and an indexed member with a smaller id."""
        matches = [
            (neighbour, query, overlap)
            for query in self._queries
            for neighbour, overlap in self._partners(
                query, self._is_indexed & (self._ids < self._ids[query])
            )
        ]
        left, right, overlaps = np.array(matches, np.int64).reshape(-1, 3).T
        jaccard = overlaps / (self._sizes[left] + self._sizes[right] - overlaps)
        return pa.table(
            {
                "first_id": self._ids[left],
                "other_id": self._ids[right],
                "jaccard": jaccard,
            }
        )

    def _partners(
        self, query: int, candidate_mask: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        sizes = self._sizes
        candidate_mask &= (sizes <= self._largest_partners[query]) & (
            self._largest_partners >= sizes[query]
        )
        if candidate_mask.any():
            thresholds = self._similarity.required_overlap(sizes + sizes[query])
            for candidate, overlap in self._index.search(
                query, int(thresholds[candidate_mask].min()), candidate_mask
            ):
                if overlap >= thresholds[candidate]:
                    yield candidate, overlap


def _find_spanning_edges(
    members: DataFrame, similarity: Similarity, chunk_shingles: int
) -> DataFrame:
    """Return edges (src, dst) with the same connected components as the full similarity graph.

    Each chunk is first searched independently, together with its canopy's centre. Only members still
    not connected to the centre are then matched against the other chunks.
    """

    def find_roots(groups: GroupedData) -> DataFrame:
        schema = "canopy long, doc_id long, root long"
        return groups.applyInArrow(
            lambda table: ChunkSearch(table, similarity).roots(), schema
        )

    chunk_ids = when(
        col("doc_id") == col("centre"), _numbers_below("chunks")
    ).otherwise(array("chunk"))
    chunk_members = members.withColumn("chunk", explode(chunk_ids)).withColumns(
        {"root": col("doc_id"), "is_query": lit(True), "is_indexed": lit(True)}
    )
    roots = materialize(
        find_roots(chunk_members.groupBy("canopy", "chunk")), free_shuffles=True
    )
    split_canopies = members.filter("chunks > 1")
    if not split_canopies.isEmpty():
        split_canopies = materialize(
            split_canopies.join(roots.distinct(), ["canopy", "doc_id"]),
            free_shuffles=True,
        )
        unresolved = split_canopies.filter("root != centre")
        roots = roots.union(
            find_roots(
                _pair_queries_with_chunks(unresolved, split_canopies, chunk_shingles)
            )
        )
    return roots.filter("doc_id != root").selectExpr("doc_id AS src", "root AS dst")


def _pair_queries_with_chunks(
    queries: DataFrame, members: DataFrame, chunk_shingles: int
) -> GroupedData:
    """Build one group for each combination of query batch and member chunk within a canopy."""
    batch_counts = queries.groupBy("canopy").agg(
        required_chunk_count(chunk_shingles).alias("batches")
    )
    combined = queries.withColumn("is_query", lit(True)).union(
        members.withColumn("is_query", lit(False))
    )
    is_query = col("is_query")
    batch_id = pmod(xxhash64("doc_id"), col("batches"))
    return (
        salted_join(combined, batch_counts, ["canopy"], "inner")
        .withColumn(
            "chunk",
            explode(when(is_query, _numbers_below("chunks")).otherwise(array("chunk"))),
        )
        .withColumn(
            "batch",
            explode(
                when(is_query, array(batch_id)).otherwise(_numbers_below("batches"))
            ),
        )
        .withColumn("is_indexed", ~is_query)
        .groupBy("canopy", "batch", "chunk")
    )


def _group_identical_sets(sets: DataFrame) -> DataFrame:
    non_empty_sets = sets.filter("digest IS NOT NULL")
    return non_empty_sets.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("copies")
    )


def _map_documents_to_sets(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    distinct_sets = materialize(_group_identical_sets(sets))
    directed_edges = pairs.selectExpr(
        "stack(2, first_id, other_id, other_id, first_id) AS (own_id, first_id)"
    )
    match_counts = (
        salted_join(directed_edges, distinct_sets, ["first_id"], "inner")
        .groupBy(col("own_id").alias("first_id"))
        .agg(F.sum("copies").alias("linked"))
    )
    set_stats = distinct_sets.join(match_counts, "first_id", "left")
    return salted_join(sets.drop("shingles"), set_stats, ["digest"], "left").selectExpr(
        "doc_id",
        "coalesce(first_id, doc_id) AS first_id",
        "coalesce(copies - 1, 0) + coalesce(linked, 0) AS n_links",
    )


def _numbers_below(count_col: str) -> Column:
    return sequence(lit(0).cast("long"), col(count_col) - 1)
