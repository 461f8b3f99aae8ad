"""T-occurrence search: find the ids that appear in at least T sorted posting lists.

Implements the algorithms from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String
Searches". Lists are weighted here, so the many identical lists produced by near-duplicates are processed only once.
"""

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pandas as pd

# Cost of probing a list relative to merging it.
_PROBE_COST = 0.0085
_LONG_LIST_THRESHOLD = 16

WeightedList = tuple[Sequence[int], int]


def divide_skip(
    posting_lists: list[WeightedList],
    min_id: int,
    required_weight: Callable[[int], int],
) -> Iterator[int]:
    """Yield each id >= ``min_id`` whose total list weight is at least ``required_weight(id)``.

    ``required_weight`` must be positive and non-decreasing. The longest lists are excluded from the merge as long as
    their combined weight cannot reach the threshold. The short lists are merged, and only ids with enough weight there
    are probed in the long lists.
    """
    short_lists = sorted(posting_lists, key=lambda entry: len(entry[0]))
    if not short_lists:
        return
    threshold = required_weight(min_id)
    long_lists = []
    long_weight = 0
    max_long_weight = min(
        threshold - 1,
        threshold / (_PROBE_COST * math.log2(len(short_lists[-1][0])) + 1),
    )
    while short_lists and long_weight + short_lists[-1][1] <= max_long_weight:
        long_lists.append(short_lists.pop())
        long_weight += long_lists[-1][1]
    for candidate, weight in merge_skip(short_lists, min_id, threshold - long_weight):
        slack = weight + long_weight - required_weight(candidate)
        for ids, list_weight in reversed(long_lists):
            if slack < 0:
                break
            position = bisect_left(ids, candidate)
            if position == len(ids) or ids[position] != candidate:
                slack -= list_weight
        if slack >= 0:
            yield candidate


def merge_skip(
    posting_lists: list[WeightedList], min_id: int, threshold: int
) -> Iterator[tuple[int, int]]:
    """Heap-merge the lists, yielding ``(id, weight)`` for each id >= ``min_id`` whose weight reaches ``threshold``."""
    cursors = (
        (ids, bisect_left(ids, min_id), list_index)
        for list_index, (ids, _) in enumerate(posting_lists)
    )
    heap = [
        (ids[position], position, list_index)
        for ids, position, list_index in cursors
        if position < len(ids)
    ]
    heapify(heap)
    while heap:
        # No id below the pivot can reach the threshold, so lists positioned before the pivot skip ahead to it.
        popped, weight, pivot = [], 0, None
        while heap and (weight < threshold or heap[0][0] == pivot):
            popped.append(heappop(heap))
            pivot, _, list_index = popped[-1]
            weight += posting_lists[list_index][1]
        if weight < threshold:
            return
        if popped[0][0] == pivot:
            yield pivot, weight
            pivot += 1
        for _, position, list_index in popped:
            ids = posting_lists[list_index][0]
            if (position := bisect_left(ids, pivot, position)) < len(ids):
                heappush(heap, (ids[position], position, list_index))


class OverlapIndex:
    """Inverted index for finding the ``targets`` whose Jaccard similarity to a query set is at least ``threshold``.

    In a cluster of near-duplicates, most posting lists contain almost every set, and merging them would take cubic
    time. Such lists are complemented to hold the sets that *lack* the shingle. Given c complemented lists, two sets
    that appear in a and b of them have an overlap of c - a - b plus the number of lists they share. Each set therefore
    contributes a fixed term to the required overlap (``_demands``), and a pair is similar if its shared list count
    reaches the sum of both terms. If that sum is not positive, the pair matches without a search.
    """

    def __init__(
        self,
        sets: Sequence[np.ndarray],
        sizes: np.ndarray,
        targets: np.ndarray,
        threshold: Fraction,
    ):
        """Build the index. ``sizes`` includes shingles that were dropped from ``sets`` for being unique to one set."""
        set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))
        codes, _ = pd.factorize(np.concatenate(sets))
        list_lengths = np.bincount(codes)
        is_complemented = list_lengths > max(_LONG_LIST_THRESHOLD, len(sets) / 2)
        complemented_mask = is_complemented[codes]
        regular_mask = ((list_lengths > 1) & ~is_complemented)[codes]
        is_missing = np.ones((len(sets), is_complemented.sum()), bool)
        is_missing[
            set_ids[complemented_mask],
            (is_complemented.cumsum() - 1)[codes[complemented_mask]],
        ] = False
        complement_set_ids, complement_codes = is_missing.nonzero()

        # Jaccard >= p / q is equivalent to overlap * (p + q) >= p * (sum of sizes). Scale the per-set terms to integers.
        p, q = threshold.as_integer_ratio()
        self._scale = 2 * (p + q)
        self._demands = 2 * p * sizes.astype(np.int64) + (p + q) * (
            2 * is_missing.sum(axis=1) - is_missing.shape[1]
        )
        self._targets = targets[np.argsort(self._demands[targets], kind="stable")]
        self._target_demands = self._demands[self._targets].tolist()
        self._place = {
            target: position for position, target in enumerate(self._targets.tolist())
        }

        self._lists_of: list[list[WeightedList]] = [[] for _ in sets]
        postings = np.append(
            codes[regular_mask], len(list_lengths) + complement_codes
        ), np.append(set_ids[regular_mask], complement_set_ids)
        for members, weight in _deduplicate_posting_lists(*postings):
            if positions := sorted(
                self._place[member] for member in members if member in self._place
            ):
                for member in members:
                    self._lists_of[member].append((positions, weight))

    def similar_to(self, query: int) -> np.ndarray:
        """Return the similar targets. If ``query`` is a target, search only later ones so each pair is found once."""
        query_term = int(self._demands[query])
        target_terms = self._target_demands
        scale = self._scale
        start = self._place.get(query, -1) + 1
        search_start = max(start, bisect_left(target_terms, 1 - query_term))
        posting_lists = self._lists_of[query]
        if search_start == len(target_terms) or query_term + target_terms[
            search_start
        ] > scale * sum(weight for _, weight in posting_lists):
            return self._targets[start:search_start]
        matches = list(
            divide_skip(
                posting_lists,
                search_start,
                lambda position: -((query_term + target_terms[position]) // -scale),
            )
        )
        return np.append(self._targets[start:search_start], self._targets[matches])


def _deduplicate_posting_lists(
    codes: np.ndarray, set_ids: np.ndarray
) -> Iterator[tuple[list[int], int]]:
    """Yield each distinct posting list and the number of codes sharing it. ``set_ids`` must ascend within each code."""
    order = np.argsort(codes, kind="stable")
    packed = set_ids[order].astype(np.int32).tobytes()
    byte_offsets = 4 * np.flatnonzero(np.diff(codes[order], prepend=-1, append=-1))
    for members, weight in Counter(
        packed[start:end] for start, end in pairwise(byte_offsets.tolist())
    ).items():
        yield np.frombuffer(members, np.int32).tolist(), weight
