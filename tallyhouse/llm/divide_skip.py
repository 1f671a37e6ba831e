"""T-occurrence search over the inverted index of one shard of sets.

Based on Li, Lu and Lu, "Efficient merging and filtering algorithms for approximate string searches"
(2008). A set matches a query if it occurs in at least T of the query's posting lists. DivideSkip
separates the L longest lists, heap-merges the rest to find candidates that occur at least T - L
times, and probes the long lists by binary search for those candidates only.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from fractions import Fraction
from heapq import heapify, heappop, heappush

import numpy as np

from tallyhouse.llm.arrays import RaggedArray, build_spanning_forest

# Cost of a binary search step relative to a heap step, taken from the paper. It determines L.
_PROBE_COST = 0.0085
# Posting lists up to this length are cheap to merge, whatever fraction of the shard they cover.
_SHORT_LIST_LENGTH = 16


class ShardIndex:
    """An inverted index over sorted sets of distinct integers.

    In a shard of near-duplicates, almost every posting list would contain almost every set. A list
    that contains most sets is therefore complemented to store the sets that *lack* its element. This
    preserves the symmetric difference of any two sets, whose size determines the required overlap.
    """

    def __init__(self, sets: RaggedArray, threshold: Fraction) -> None:
        self._threshold = threshold
        self._count = len(sets)
        self._sizes = sets.lengths
        elements, frequencies = np.unique(sets.values, return_counts=True)
        self._usual = elements[frequencies > max(self._count / 2, _SHORT_LIST_LENGTH)]
        entries = [self._entries(members) for members in sets]
        forward_index = RaggedArray.of_lengths(
            np.concatenate(entries), np.fromiter(map(len, entries), int)
        )
        self._entry_counts = forward_index.lengths
        self._elements, list_ids, lengths = np.unique(
            forward_index.values, return_inverse=True, return_counts=True
        )
        # Encode each posting as list id * set count + set id, so all lists form one sorted array.
        self._lists = RaggedArray.of_lengths(
            np.sort(list_ids * self._count + forward_index.owners()), lengths
        )
        self._list_lengths = lengths

    def search(
        self, query: np.ndarray, search_mask: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the ids of sets in ``search_mask`` that meet the Jaccard threshold, in up to two batches.

        Sets that require no overlap come first. The caller may then narrow the mask in place.
        """
        entries = self._entries(query)
        numerator, denominator = self._threshold.as_integer_ratio()
        max_distance = (
            (denominator - numerator)
            * (len(query) + self._sizes)
            // (denominator + numerator)
        )
        required_overlap = -((max_distance - len(entries) - self._entry_counts) // 2)
        yield np.flatnonzero(search_mask & (required_overlap <= 0))

        positions = np.searchsorted(self._elements, entries)
        list_ids = positions[
            np.searchsorted(self._elements, entries, "right") > positions
        ]
        max_overlap = np.minimum(len(list_ids), self._entry_counts)
        candidate_mask = (
            search_mask & (required_overlap > 0) & (required_overlap <= max_overlap)
        )
        if candidate_mask.any():
            yield self._divide_skip(list_ids, required_overlap, candidate_mask)

    def _entries(self, members: np.ndarray) -> np.ndarray:
        if not len(self._usual):
            return members
        return np.setxor1d(members, self._usual, assume_unique=True)

    def _divide_skip(
        self,
        list_ids: np.ndarray,
        required_overlap: np.ndarray,
        candidate_mask: np.ndarray,
    ) -> np.ndarray:
        min_overlap = int(required_overlap[candidate_mask].min())
        list_ids = list_ids[np.argsort(-self._list_lengths[list_ids])]
        max_length = self._list_lengths[list_ids[0]]
        num_long = min(
            int(min_overlap / (_PROBE_COST * math.log2(max_length) + 1)),
            min_overlap - 1,
        )
        long_list_ids = list_ids[:num_long]
        short_list_ids = list_ids[num_long:]

        postings = self._lists.cut(
            self._lists.starts[short_list_ids], self._list_lengths[short_list_ids]
        )
        set_ids = postings.values % self._count
        short_lists = RaggedArray(set_ids, postings.offsets).where(
            candidate_mask[set_ids]
        )
        merged = list(
            merge_skip([row.tolist() for row in short_lists], min_overlap - num_long)
        )
        candidates, overlaps = np.array(merged, np.int64).reshape(-1, 2).T

        probes = long_list_ids[:, None] * self._count + candidates
        found = self._lists.values.take(
            np.searchsorted(self._lists.values, probes), mode="clip"
        )
        return candidates[
            overlaps + (found == probes).sum(axis=0) >= required_overlap[candidates]
        ]


def merge_skip(lists: Sequence[list[int]], min_count: int) -> Iterator[tuple[int, int]]:
    """Yield ``(value, count)`` for each value found in at least ``min_count`` of the sorted lists."""
    heap = [(values[0], list_id, 0) for list_id, values in enumerate(lists) if values]
    heapify(heap)
    while len(heap) >= min_count:
        smallest, popped = heap[0][0], []
        while heap and heap[0][0] == smallest:
            popped.append(heappop(heap))
        if len(popped) >= min_count:
            yield smallest, len(popped)
            target = smallest + 1
        else:
            # A value below the min_count-th smallest list head cannot occur in enough lists.
            popped += [heappop(heap) for _ in range(min_count - 1 - len(popped))]
            target = heap[0][0]
        for _, list_id, position in popped:
            values = lists[list_id]
            position = bisect_left(values, target, position)
            if position < len(values):
                heappush(heap, (values[position], list_id, position))


def find_component_edges(
    index: ShardIndex,
    component_ids: np.ndarray,
    queries: RaggedArray,
    query_component_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges that connect each query's component to those of all similar indexed sets.

    Sets already in the query's component are skipped, so duplicates cost at most one edge.
    """
    component_ids = component_ids.copy()
    edges = []
    for query, query_component in zip(
        queries, query_component_ids.tolist(), strict=True
    ):
        search_mask = component_ids != query_component
        for matches in index.search(query, search_mask):
            if len(matches):
                matched_components = np.unique(component_ids[matches])
                edges += [
                    (query_component, component)
                    for component in matched_components.tolist()
                ]
                search_mask &= ~np.isin(component_ids, matched_components)
                component_ids[~search_mask] = query_component
    return build_spanning_forest(*np.array(edges, np.int64).reshape(-1, 2).T)
