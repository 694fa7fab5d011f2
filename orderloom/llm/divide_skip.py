"""T-occurrence search over posting lists, based on Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for
Approximate String Searches" (2008). Each list is weighted by the number of shingles it represents.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd

from orderloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)

# The cost of a binary search probe relative to a heap operation, as tuned in the paper.
_PROBE_COST = 0.0085
_PROBE_BATCH_SIZE = 4096


def merge_skip(
    lists: list[list[int]], weights: list[int], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield (value, weight) for each value whose total weight across the sorted ``lists`` is at least ``threshold``.

    When the smallest value is below the threshold, lists are popped while their combined weight stays below it, then
    skip ahead to the next value on the heap.
    """
    heap = [(values[0], list_id) for list_id, values in enumerate(lists) if values]
    heapify(heap)
    while heap:
        min_value, popped, weight = heap[0][0], [], 0
        while heap and (
            heap[0][0] == min_value or weight + weights[heap[0][1]] < threshold
        ):
            popped.append(heappop(heap)[1])
            weight += weights[popped[-1]]
        if weight >= threshold:
            yield min_value, weight
        elif not heap:
            return
        target = min_value + 1 if weight >= threshold else heap[0][0]
        for list_id in popped:
            values = lists[list_id]
            if (position := bisect_left(values, target)) < len(values):
                heappush(heap, (values[position], list_id))


class InvertedIndex:
    """An inverted index over sets, with weighted posting lists.

    Set i has ``sizes[i]`` elements and owns the next ``n_lists[i]`` entries of ``list_ids`` and ``weights``.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        n_lists: np.ndarray,
        list_ids: np.ndarray,
        weights: np.ndarray,
    ):
        self._sizes = sizes
        self._weights = weights
        self._entry_starts = lengths_to_offsets(n_lists)
        self._lists, _ = pd.factorize(list_ids)
        self._list_lengths = np.bincount(self._lists)
        self._list_starts = lengths_to_offsets(self._list_lengths)
        # Pack all posting lists into one sorted, sentinel-terminated array so a single call can probe many of them.
        self._postings = np.append(
            np.sort(self._lists * len(sizes) + lengths_to_segment_ids(n_lists)),
            np.iinfo(np.int64).max,
        )

    def similar(self, query: int, percent: int, allowed: np.ndarray) -> np.ndarray:
        """Use DivideSkip to find the ``allowed`` sets with at least ``percent`` Jaccard similarity to set ``query``."""
        query_size = self._sizes[query]
        n_sets = len(self._sizes)
        allowed = allowed & (
            100 * np.minimum(self._sizes, query_size)
            >= percent * np.maximum(self._sizes, query_size)
        )
        if not allowed.any():
            return np.zeros(0, np.int64)
        min_overlaps = -(-percent * (self._sizes + query_size) // (100 + percent))
        threshold = int(min_overlaps[allowed].min())

        query_entries = slice(self._entry_starts[query], self._entry_starts[query + 1])
        longest_first = np.argsort(
            -self._list_lengths[self._lists[query_entries]], kind="stable"
        )
        lists = self._lists[query_entries][longest_first]
        weights = self._weights[query_entries][longest_first]
        prefix_weights = lengths_to_offsets(weights)
        max_long_weight = min(
            threshold / (_PROBE_COST * math.log2(self._list_lengths[lists[0]]) + 1),
            threshold - 1,
        )
        n_long = int(np.searchsorted(prefix_weights, max_long_weight, side="right")) - 1

        short_lists = self._members(lists[n_long:], allowed)
        matches = list(
            merge_skip(
                short_lists,
                weights[n_long:].tolist(),
                threshold - int(prefix_weights[n_long]),
            )
        )
        candidates, overlaps = np.array(matches, np.int64).reshape(-1, 2).T
        while True:
            is_viable = overlaps + prefix_weights[n_long] >= min_overlaps[candidates]
            candidates = candidates[is_viable]
            overlaps = overlaps[is_viable]
            if not (n_long and len(candidates)):
                return candidates
            batch = slice(
                max(n_long - _PROBE_BATCH_SIZE // len(candidates) - 1, 0), n_long
            )
            probes = lists[batch, None] * n_sets + candidates
            overlaps = overlaps + weights[batch] @ (
                self._postings[np.searchsorted(self._postings, probes)] == probes
            )
            n_long = batch.start

    def _members(self, lists: np.ndarray, allowed: np.ndarray) -> list[list[int]]:
        set_ids = self._postings[
            concat_ranges(self._list_starts[lists], self._list_lengths[lists])
        ] % len(self._sizes)
        is_allowed = allowed[set_ids]
        offsets = lengths_to_offsets(is_allowed)[
            lengths_to_offsets(self._list_lengths[lists])
        ].tolist()
        set_ids = set_ids[is_allowed].tolist()
        return [
            set_ids[start:end] for start, end in zip(offsets, offsets[1:], strict=False)
        ]

    def spanning_links(
        self, percent: int, side_masks: np.ndarray, match_masks: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield an edge from the first set of each connected component to every other set in it.

        Set i can match set j if ``match_masks[i]`` and ``side_masks[j]`` share a bit. This relation must be symmetric.
        Visited sets are excluded from later searches, so a component of n similar sets costs n searches rather than
        n^2 comparisons.
        """
        unvisited = side_masks.copy()
        for root in range(len(side_masks)):
            stack = [root] if unvisited[root] else []
            unvisited[root] = 0
            while stack:
                query = stack.pop()
                matches = self.similar(
                    query, percent, unvisited & match_masks[query] != 0
                ).tolist()
                unvisited[matches] = 0
                stack += matches
                yield from ((root, set_id) for set_id in matches)
