"""Chain exact matches between two texts and compute word-level alignments along each chain.

Positions are word offsets: ``x`` in the later text (*query*), ``y`` in the earlier one (*source*).
"""

import operator
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import takewhile
from typing import NamedTuple

# Chaining penalty per word skipped in either text; a matched word scores 1.
GAP_COST = 0.1
# Alignment penalty per edit, and the X-drop threshold: the maximum drop below the best score.
EDIT_COST = 3
MAX_DROP = 24


class Anchor(NamedTuple):
    """An exact match of consecutive words between the two texts."""

    x: int
    y: int
    length: int


class Alignment(NamedTuple):
    """Two aligned word spans (ends exclusive) that differ by ``edits`` word edits."""

    x: int
    x_end: int
    y: int
    y_end: int
    edits: int


class MaxFenwickTree:
    """Fenwick tree with point updates and prefix-maximum queries in logarithmic time."""

    def __init__(self, size: int, min_value: tuple):
        self.lowest = min_value
        self.nodes = [min_value] * (size + 1)

    def put(self, index: int, value: tuple) -> None:
        node = index + 1
        while node < len(self.nodes):
            self.nodes[node] = max(self.nodes[node], value)
            node += node & -node

    def greatest(self, prefix_length: int) -> tuple:
        best = self.lowest
        while prefix_length:
            best = max(best, self.nodes[prefix_length])
            prefix_length -= prefix_length & -prefix_length
        return best


def chain_scores(
    anchors: Sequence[Anchor], overlap: int
) -> tuple[list[float], list[int]]:
    """Return the best chain score ending at each anchor, and its predecessor's index or -1.

    A predecessor must end before the anchor in both texts, allowing ``overlap`` words of overlap.
    The gap cost separates into one term per anchor, so a sweep along ``x`` that indexes completed
    anchors by their end in ``y`` finds the best predecessor with one prefix-maximum query.
    """
    ends = [(a.x + a.length - overlap, a.y + a.length - overlap) for a in anchors]
    y_ends = sorted({y for _, y in ends})
    pending = sorted(range(len(anchors)), key=ends.__getitem__, reverse=True)
    tree = MaxFenwickTree(len(y_ends), (float("-inf"), -1))
    scores = [float(a.length) for a in anchors]
    predecessors = [-1] * len(anchors)
    for current in sorted(range(len(anchors)), key=anchors.__getitem__):
        x, y, _ = anchors[current]
        while pending and ends[pending[-1]][0] <= x:
            completed = pending.pop()
            adjusted_score = scores[completed] + GAP_COST * sum(ends[completed])
            tree.put(
                bisect_left(y_ends, ends[completed][1]), (adjusted_score, completed)
            )
        adjusted_score, predecessor = tree.greatest(bisect_right(y_ends, y))
        if (gain := adjusted_score - GAP_COST * (x + y)) > 0:
            scores[current] += gain
            predecessors[current] = predecessor
    return scores, predecessors


def best_chains(
    anchors: Sequence[Anchor], overlap: int, min_words: int
) -> Iterator[list[Anchor]]:
    """Yield chains spanning at least half of ``min_words`` in ``x``, unless already fully covered.

    Only anchors of at least ``min_words`` mark words as covered, since each is a passage by itself.
    Shorter anchors and gaps may not survive alignment, so overlapping chains must still be tried.
    """
    scores, predecessors = chain_scores(anchors, overlap)
    used, chains = [False] * len(anchors), []
    for index in sorted(range(len(anchors)), key=lambda n: (-scores[n], anchors[n])):
        chain = []
        while index >= 0 and not used[index]:
            used[index] = True
            chain.append(anchors[index])
            index = predecessors[index]
        if chain and chain[0].x + chain[0].length - chain[-1].x >= min_words // 2:
            chains.append(chain[::-1])

    # Yield chains with many uncovered words first, which prunes most chains in repetitive text.
    covered = bytearray(max(anchor.x + anchor.length for anchor in anchors))
    for min_uncovered in (min_words // 2, 1):
        candidates, chains = chains, []
        for chain in candidates:
            if (
                covered.count(0, chain[0].x, chain[-1].x + chain[-1].length)
                < min_uncovered
            ):
                chains.append(chain)
                continue
            for x, _, length in chain:
                if length >= min_words:
                    covered[x : x + length] = b"\1" * length
            yield chain


def _iter_wavefronts(
    query: Sequence[str], source: Sequence[str]
) -> Iterator[tuple[float, int, int, int]]:
    """Yield ``(score, edits, x, y)`` for prefix alignments with 0, 1, 2... edits.

    These are the furthest-reaching paths on each diagonal. Paths more than ``MAX_DROP`` below the
    best score are pruned, so the search terminates quickly on unrelated texts.
    """
    wavefront, edits, best_score = {0: 0}, 0, 0.0
    while wavefront:
        next_wavefront: dict[int, int] = {}
        for diagonal, x in wavefront.items():
            y = x + diagonal
            while x < len(query) and y < len(source) and query[x] == source[y]:
                x, y = x + 1, y + 1
            score = (x + y) / 2 - EDIT_COST * edits
            if score >= best_score - MAX_DROP:
                best_score = max(best_score, score)
                yield score, edits, x, y
                for next_diagonal, next_x in (
                    (diagonal, x + 1),
                    (diagonal - 1, x + 1),
                    (diagonal + 1, x),
                ):
                    if next_x <= len(query) and next_x + next_diagonal <= len(source):
                        next_wavefront[next_diagonal] = max(
                            next_x, next_wavefront.get(next_diagonal, 0)
                        )
        wavefront, edits = next_wavefront, edits + 1


def _extend_alignment(
    query: Sequence[str], source: Sequence[str]
) -> tuple[int, int, int]:
    """Return the edit count, query length and source length of the best prefix alignment.

    An edit improves the score only if ``EDIT_COST`` consecutive matches follow. Most inputs share
    no such n-gram after their first mismatch, so the search can usually be skipped.
    """
    prefix_length = sum(takewhile(bool, map(operator.eq, query, source)))
    query_ngrams, source_ngrams = (
        zip(*(words[prefix_length + offset :] for offset in range(EDIT_COST)))
        for words in (query, source)
    )
    if set(query_ngrams).isdisjoint(source_ngrams):
        return 0, prefix_length, prefix_length
    return max(_iter_wavefronts(query, source), key=lambda state: state[0])[1:]


def _align_gap(query: Sequence[str], source: Sequence[str]) -> tuple[float, int] | None:
    """Globally align two gaps and return the score and edit count, or None if too dissimilar."""
    lengths = (len(query), len(source))
    return next(
        (
            state[:2]
            for state in _iter_wavefronts(query, source)
            if state[2:] == lengths
        ),
        None,
    )


def _align_chain_segments(
    query: Sequence[str], source: Sequence[str], chain: Sequence[Anchor]
) -> list[Alignment]:
    """Align the gaps between anchors, splitting the chain into segments where they align poorly."""
    segments: list[Alignment] = []
    x_end = y_end = edits = 0
    score = best_score = 0.0
    for x, y, length in chain:
        overlap = max(x_end - x, y_end - y, 0)
        x = x + overlap
        y = y + overlap
        length = length - overlap
        gap = _align_gap(query[x_end:x], source[y_end:y]) if segments else None
        x_end, y_end = x + length, y + length
        if gap is None or score + gap[0] < max(0, best_score - MAX_DROP):
            segments.append(Alignment(x, x_end, y, y_end, 0))
            score, best_score, edits = length, length, 0
        else:
            score = score + gap[0] + length
            edits = edits + gap[1]
            if score > best_score:
                best_score, segments[-1] = score, segments[-1]._replace(
                    x_end=x_end, y_end=y_end, edits=edits
                )
    return segments


def align_chain(
    query: Sequence[str], source: Sequence[str], chain: Sequence[Anchor]
) -> Iterator[Alignment]:
    """Yield the local alignments along a chain, each extended beyond its outer anchors."""
    aligned_end = 0
    for segment in _align_chain_segments(query, source, chain):
        if segment.x_end > aligned_end:
            left_edits, x_left, y_left = _extend_alignment(
                query[: segment.x][::-1], source[: segment.y][::-1]
            )
            right_edits, x_right, y_right = _extend_alignment(
                query[segment.x_end :], source[segment.y_end :]
            )
            aligned_end = segment.x_end + x_right
            edits = left_edits + segment.edits + right_edits
            yield Alignment(
                segment.x - x_left,
                aligned_end,
                segment.y - y_left,
                segment.y_end + y_right,
                edits,
            )
