"""Union and difference of sorted lists of unique ids via galloping search (Bentley and Yao, 1976).

A merge copies or skips a whole run of ids after a search that is logarithmic in the run's length,
so merging a short list with a long one is cheap. Inputs must be in ascending order.
"""

from bisect import bisect_left
from collections.abc import Sequence
from heapq import heapify, heappop, heappush


def galloping_search(ids: Sequence[int], start: int, target: int) -> int:
    """Return the first index from ``start`` with an id >= ``target``, or ``len(ids)`` if none."""
    probe, stride = start, 1
    while probe < len(ids) and ids[probe] < target:
        start = probe + 1
        probe = probe + stride
        stride = 2 * stride
    return bisect_left(ids, target, start, min(probe, len(ids)))


def union(id_lists: Sequence[Sequence[int]]) -> list[int]:
    """Return the sorted union of the lists using a k-way merge.

    Each step copies from the list with the smallest head, up to the next smallest head.
    """
    cursors = [(ids[0], list_idx, 0) for list_idx, ids in enumerate(id_lists) if ids]
    heapify(cursors)
    merged: list[int] = []
    while cursors:
        head, list_idx, start = heappop(cursors)
        ids = id_lists[list_idx]
        end = galloping_search(ids, start + 1, cursors[0][0]) if cursors else len(ids)
        is_duplicate = bool(merged) and merged[-1] == head
        merged += ids[start + is_duplicate : end]
        if end < len(ids):
            heappush(cursors, (ids[end], list_idx, end))
    return merged


def difference(ids: Sequence[int], excluded: Sequence[int]) -> list[int]:
    """Return the ids not in ``excluded``, alternating galloping searches between the two lists."""
    result: list[int] = []
    i = j = 0
    while i < len(ids):
        j = galloping_search(excluded, j, ids[i])
        end = galloping_search(ids, i, excluded[j]) if j < len(excluded) else len(ids)
        result += ids[i:end]
        i = max(end, i + 1)
    return result
