"""T-occurrence search over the posting lists of one size-bounded block of weighted sets.

Implements DivideSkip from Li, Lu and Lu, "Efficient merging and filtering algorithms for
approximate string searches" (2008). To overlap the query by ``T``, a set's overlap on the query's
short lists must be at least ``T`` minus the total weight of the long lists. Only the short lists
are therefore merged, using a heap that skips candidates below that bound, and the long lists are
probed by binary search.
"""

from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction
from heapq import heapify, heappop, heappush
from math import log2

import numpy as np

from riskloom.llm.spans import counts_to_bounds, group_sums, bounds_to_group_ids

# The paper's coefficient for the cost of a probe relative to a merge step.
PROBE_COST = 0.0085


class InvertedIndex:
    """Maps each shared token to a sorted posting list of the ids of the sets that contain it."""

    def __init__(
        self, tokens: np.ndarray, weights: np.ndarray, bounds: np.ndarray
    ) -> None:
        _, list_ids, lengths = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        is_shared = lengths[list_ids] > 1
        self._lists = list_ids[is_shared]
        self._weights = weights[is_shared]
        self._bounds = counts_to_bounds(group_sums(is_shared, bounds))
        self._sets = len(bounds) - 1
        self._lengths = np.where(lengths > 1, lengths, 0)
        self._starts = counts_to_bounds(self._lengths)
        postings = np.sort(self._lists * self._sets + bounds_to_group_ids(self._bounds))
        self._postings = np.append(postings, len(lengths) * self._sets)
        self._members = memoryview(postings % self._sets)
        self.shared_weights = group_sums(self._weights, self._bounds)

    def search(
        self, query_id: int, min_overlap: int, candidate_mask: bytearray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(set_id, overlap)`` for candidates sharing at least ``min_overlap`` in weight.

        Ids are yielded in ascending order. The caller may clear entries of ``candidate_mask``
        during iteration.
        """
        query_slice = slice(self._bounds[query_id], self._bounds[query_id + 1])
        longest_first = np.argsort(-self._lengths[self._lists[query_slice]])
        list_ids = self._lists[query_slice][longest_first]
        weights = self._weights[query_slice][longest_first]
        if not len(list_ids):
            return
        weight_budget = min_overlap / (
            PROBE_COST * log2(self._lengths[list_ids[0]]) + 1
        )
        num_long = np.searchsorted(
            np.cumsum(weights), min(weight_budget, min_overlap - 1), side="right"
        )
        long_keys = list_ids[:num_long] * self._sets
        long_weights = weights[:num_long]
        min_short_overlap = min_overlap - int(long_weights.sum())
        for set_id, short_overlap in self._merge_skip(
            list_ids[num_long:], weights[num_long:], min_short_overlap, candidate_mask
        ):
            probes = long_keys + set_id
            hits = self._postings[np.searchsorted(self._postings, probes)] == probes
            if (
                overlap := short_overlap + int(long_weights[hits].sum())
            ) >= min_overlap:
                yield set_id, overlap

    def _merge_skip(
        self,
        list_ids: np.ndarray,
        weights: np.ndarray,
        min_overlap: int,
        candidate_mask: bytearray,
    ) -> Iterator[tuple[int, int]]:
        set_ids = self._members
        cursors = np.column_stack(
            [self._starts[list_ids], self._starts[list_ids + 1], weights]
        ).tolist()
        heap = [(set_ids[pos], pos, end, weight) for pos, end, weight in cursors]
        heapify(heap)
        while heap:
            set_id, popped, overlap = heap[0][0], [], 0
            while heap and heap[0][0] == set_id:
                popped.append(heappop(heap))
                overlap += popped[-1][3]
            next_id = set_id + 1
            if overlap < min_overlap:
                while heap and overlap + heap[0][3] < min_overlap:
                    popped.append(heappop(heap))
                    overlap += popped[-1][3]
                next_id = heap[0][0] if heap else self._sets
            elif candidate_mask[set_id]:
                yield set_id, overlap
            if (next_id := candidate_mask.find(1, next_id)) < 0:
                return
            for _, pos, end, weight in popped:
                if (pos := bisect_left(set_ids, next_id, pos, end)) < end:
                    heappush(heap, (set_ids[pos], pos, end, weight))


def find_spanning_edges(
    index: InvertedIndex,
    sizes: np.ndarray,
    groups: np.ndarray,
    search_limits: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, int]]:
    """Yield spanning edges between ``groups`` that contain similar sets.

    Set ``i`` searches the first ``search_limits[i]`` sets, skipping those already in its component.
    A block of near duplicates therefore costs one verified pair per set, and no edge that would
    merge two groups is missed.
    """
    components = groups.copy()
    candidate_mask = bytearray(len(sizes))
    is_candidate = np.frombuffer(candidate_mask, bool)
    overlap_ratio = threshold / (1 + threshold)
    for query_id in np.flatnonzero(search_limits):
        min_overlaps = -(
            -(sizes + sizes[query_id])
            * overlap_ratio.numerator
            // overlap_ratio.denominator
        )
        max_overlaps = np.minimum(index.shared_weights, index.shared_weights[query_id])
        is_candidate[:] = (max_overlaps >= min_overlaps) & (
            components != components[query_id]
        )
        is_candidate[search_limits[query_id] :] = False
        if not is_candidate.any():
            continue
        for set_id, overlap in index.search(
            query_id, int(min_overlaps[is_candidate].min()), candidate_mask
        ):
            if overlap >= min_overlaps[set_id]:
                yield components[query_id], components[set_id]
                components[components == components[query_id]] = components[set_id]
                is_candidate &= components != components[query_id]
