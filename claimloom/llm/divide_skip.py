"""T-occurrence search over an inverted index using DivideSkip (Li, Lu and Lu, 2008)."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np

# Cost of probing a posting list relative to merging it. Determines how many lists are treated as long.
PROBE_COST = 0.0085


class InvertedIndex:
    """Maps each token to a sorted posting list of the ids of the sets containing it.

    Set ``i`` consists of the distinct ``tokens`` from ``offsets[i]`` to ``offsets[i + 1]``.
    """

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray):
        self._bounds = offsets
        self._set_count = len(offsets) - 1
        _, self._list_of, self._lengths = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        self._ends = np.cumsum(self._lengths)
        set_ids = np.repeat(np.arange(self._set_count), np.diff(offsets))
        # Store all posting lists in one sorted array, so that a single call can probe many of them.
        self._postings = np.sort(self._list_of * self._set_count + set_ids)
        self._holders = memoryview(self._postings % self._set_count)

    def search(
        self, query: int, threshold: int, candidate_mask: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (set id, overlap) for each candidate sharing at least ``threshold`` tokens with set ``query``.

        The caller may clear entries of ``candidate_mask`` between results; the search then skips them.
        """
        query_lists = self._list_of[self._bounds[query] : self._bounds[query + 1]]
        if len(query_lists) < threshold:
            return
        longest_first = query_lists[
            np.argsort(-self._lengths[query_lists], kind="stable")
        ]
        estimated_long_count = threshold / (
            PROBE_COST * math.log2(self._lengths[longest_first[0]]) + 1
        )
        long_count = min(threshold - 1, int(estimated_long_count))
        long_lists = longest_first[:long_count]
        short_lists = longest_first[long_count:]
        for candidate, short_overlap in self._merge_skip(
            short_lists, threshold - long_count, candidate_mask
        ):
            overlap = short_overlap + self._probe(long_lists, candidate)
            if overlap >= threshold:
                yield candidate, overlap

    def _probe(self, list_ids: np.ndarray, candidate: int) -> int:
        """Count how many of the given posting lists contain the candidate, using binary search."""
        probe_keys = list_ids * self._set_count + candidate
        found_keys = self._postings.take(
            self._postings.searchsorted(probe_keys), mode="clip"
        )
        return np.count_nonzero(found_keys == probe_keys)

    def _merge_skip(
        self, list_ids: np.ndarray, threshold: int, candidate_mask: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Heap-merge the posting lists and yield (set id, count) for candidates in at least ``threshold`` of them."""
        set_ids = self._holders
        ends = self._ends[list_ids]
        starts = ends - self._lengths[list_ids]
        heap = [
            (set_ids[cursor], cursor, end)
            for cursor, end in zip(starts.tolist(), ends.tolist())
        ]
        heapify(heap)
        while len(heap) >= threshold:
            min_id, popped = heap[0][0], []
            while heap and heap[0][0] == min_id:
                popped.append(heappop(heap))
            if len(popped) >= threshold:
                if candidate_mask[min_id]:
                    yield min_id, len(popped)
                target = min_id + 1
            else:
                # Once threshold - 1 lists are popped, no id below the top of the heap can be in enough lists.
                popped += [heappop(heap) for _ in range(threshold - 1 - len(popped))]
                target = heap[0][0]
            if not candidate_mask[target:].any():
                return
            target += int(candidate_mask[target:].argmax())
            for _, cursor, end in popped:
                cursor = bisect_left(set_ids, target, cursor, end)
                if cursor < end:
                    heappush(heap, (set_ids[cursor], cursor, end))
