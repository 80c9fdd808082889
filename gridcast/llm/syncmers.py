"""Document fingerprints from closed syncmers (Edgar, 2021), using only native Spark expressions.

A *k-mer* is ``k`` consecutive bytes of UTF-8 text. It is a *closed syncmer* if its first or last
*s-mer* (``s`` consecutive bytes) has the minimum hash of all its s-mers. Selection depends only on
the k-mer itself, so an edit changes only the anchors it overlaps, and two texts that share
``2k - s - 1`` consecutive bytes always share an anchor. Anchors retain their positions, so matching
regions can be located.

An *anchor* is a packed long: a 32-bit k-mer hash in the high bits and its byte offset in the low.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.expressions import let, null_to_empty

# Positions never use this bit, so it can flag anchors from the second text in a comparison.
_SECOND_TEXT_FLAG = 1 << 31


def anchor_kmer_hash(anchor: Column) -> Column:
    """Return the hash of an anchor's k-mer."""
    return F.shiftrightunsigned(anchor, 32)


def anchor_position(anchor: Column) -> Column:
    """Return the zero-based byte offset of an anchor's k-mer."""
    return anchor.bitwiseAND(_SECOND_TEXT_FLAG - 1)


def _encode_anchor(kmer: Column, position: Column | int) -> Column:
    return F.shiftleft(F.xxhash64(kmer), 32) + position


@dataclass(frozen=True)
class Syncmers:
    """A sampling scheme that selects about two of every ``k - s + 1`` k-mers as anchors.

    Text is processed in overlapping segments of ``segment`` k-mers, which bounds memory usage on
    long texts without affecting the result.
    """

    k: int = 32
    s: int = 5
    segment: int = 4096

    def __post_init__(self) -> None:
        if not (0 < self.s < self.k <= self.s + 64 and self.segment > 0):
            raise ValueError(
                "Syncmers need 0 < s < k <= s + 64 and a positive segment."
            )

    @property
    def _block(self) -> int:
        """S-mers per block, sized so a k-mer fully covers the block next to either edge's block."""
        return (self.k - self.s + 1) // 2

    def _smer_blocks(self, data: Column) -> Column:
        """Return all s-mer hashes in blocks, padding the last with hashes of shorter substrings."""

        def hash_smers(chunk: Column) -> Column:
            smers = [
                F.substring(chunk, start + 1, self.s) for start in range(self._block)
            ]
            return F.array(*map(F.xxhash64, smers))

        starts = F.sequence(F.lit(1), F.length(data) - self.s + 1, F.lit(self._block))
        width = self._block + self.s - 1
        return F.transform(
            F.transform(starts, lambda pos: F.substring(data, pos, width)), hash_smers
        )

    def _least_edges(self, blocks: Column, minima: Column, direction: int) -> Column:
        """Return the offsets of k-mers whose first (``direction`` 1) or last (-1) s-mer is minimal.

        Only the few s-mers whose hash is at most the adjacent block's minimum need a full check.
        """
        size, last_offset = self._block, self.k - self.s

        def scan_block(block: Column, block_index: Column) -> Column:
            def has_smaller_in_block(i: Column, candidates: Column) -> Column:
                is_inward = operator.gt if direction > 0 else operator.lt
                return F.exists(
                    candidates, lambda j: is_inward(j, i) & (block[j] < block[i])
                )

            def has_smaller_in_far_block(i: Column) -> Column:
                far_index = block_index + 2 * direction
                slack = 2 * size - last_offset

                def is_smaller_in_kmer(smer_hash: Column, j: Column) -> Column:
                    in_kmer = j <= i - slack if direction > 0 else j >= i + slack
                    return (smer_hash < block[i]) & in_kmer

                has_smaller = (F.get(minima, far_index) < block[i]).eqNullSafe(True)
                return has_smaller & (
                    F.size(F.filter(blocks[far_index], is_smaller_in_kmer)) > 0
                )

            def select_starts(candidates: Column) -> Column:
                minimal = F.filter(
                    candidates,
                    lambda i: ~(
                        has_smaller_in_block(i, candidates)
                        | has_smaller_in_far_block(i)
                    ),
                )
                return F.transform(
                    minimal,
                    lambda i: block_index * size + i + min(direction, 0) * last_offset,
                )

            def find_candidates(threshold: Column) -> Column:
                return F.filter(
                    F.lit(list(range(size))), lambda i: block[i] <= threshold
                )

            def find_starts(threshold: Column) -> Column:
                return F.when(
                    minima[block_index] <= threshold,
                    let(find_candidates(threshold), select_starts),
                )

            return F.coalesce(
                let(F.get(minima, block_index + direction), find_starts), F.array()
            )

        return F.flatten(F.transform(blocks, scan_block))

    def _closed_starts(self, blocks: Column) -> Column:
        def union_edge_starts(minima: Column) -> Column:
            return F.array_union(
                *[self._least_edges(blocks, minima, direction) for direction in (1, -1)]
            )

        return F.sort_array(let(F.transform(blocks, F.array_min), union_edge_starts))

    def _in_segment(self, data: Column, offset: Column) -> Column:
        def build_anchor(start: Column) -> Column:
            return _encode_anchor(F.substring(data, start + 1, self.k), offset + start)

        starts = let(self._smer_blocks(data), self._closed_starts)
        valid_starts = F.filter(
            starts, lambda start: start.between(0, F.length(data) - self.k)
        )
        return F.transform(valid_starts, build_anchor)

    def _in_bytes(self, data: Column) -> Column:
        def scan_segment(offset: Column) -> Column:
            segment = F.substring(data, offset + 1, self.segment + self.k - 1)
            return let(
                segment, lambda segment_bytes: self._in_segment(segment_bytes, offset)
            )

        def apply_fallback(anchors: Column) -> Column:
            fallback = F.when(
                F.length(data) > 0, F.array(_encode_anchor(data, 0))
            ).otherwise(F.array())
            return F.when(F.array_size(anchors) > 0, anchors).otherwise(fallback)

        offsets = F.sequence(F.lit(0), F.length(data) - self.k, F.lit(self.segment))
        anchors = F.when(
            F.length(data) >= self.k, F.flatten(F.transform(offsets, scan_segment))
        )
        return let(anchors, apply_fallback)

    def anchors(self, text: Column) -> Column:
        """Return all anchors of a text, sorted by position.

        Null or empty text has no anchors. Text too short to contain a syncmer is hashed whole into
        a single anchor.
        """
        return let(null_to_empty(text).cast("binary"), self._in_bytes)


def fingerprint(anchors: Column) -> Column:
    """Encode anchors as Base64, using a four-byte hash and a one-byte position delta for each."""

    def encode_entry(anchor: Column, index: Column) -> Column:
        delta = anchor_position(anchor) - F.coalesce(
            anchor_position(F.get(anchors, index - 1)), F.lit(0)
        )
        return F.lpad(F.hex(F.shiftleft(anchor_kmer_hash(anchor), 8) + delta), 10, "0")

    packed = F.unhex(F.array_join(F.transform(anchors, encode_entry), ""))
    return F.replace(F.base64(packed), F.lit("\r\n"), F.lit(""))


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums by doubling, since appending would copy the array for every element."""

    def add_shifted(sums: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return F.transform(sums, lambda x, i: x + F.zeroifnull(F.get(sums, i - stride)))

    powers = F.sequence(F.lit(0), F.length(F.bin(F.size(values))) - 1)
    return F.aggregate(powers, values, add_shifted)


def decode_fingerprint(encoded: Column) -> Column:
    """Decode a :func:`fingerprint` into anchors, allowing comparison without the original text.

    A null or empty fingerprint has no anchors.
    """

    def parse_entries(data: Column) -> Column:
        def parse_entry(_: Column, index: Column) -> Column:
            return F.conv(F.hex(F.substring(data, 5 * index + 1, 5)), 16, 10).cast(
                "long"
            )

        return F.transform(
            F.array_repeat(F.lit(0), (F.length(data) / 5).cast("int")), parse_entry
        )

    def to_anchors(entries: Column) -> Column:
        positions = _prefix_sums(F.transform(entries, lambda entry: entry % 256))
        kmers = F.transform(
            entries, lambda entry: F.shiftleft(F.shiftright(entry, 8), 32)
        )
        return F.zip_with(kmers, positions, lambda kmer, position: kmer + position)

    return let(let(F.unbase64(null_to_empty(encoded)), parse_entries), to_anchors)


def _same_kmer(anchor: Column, other: Column) -> Column:
    return anchor_kmer_hash(anchor.bitwiseXOR(other)).eqNullSafe(0)


def _first_occurrences(anchors: Column) -> Column:
    def deduplicate(ordered: Column) -> Column:
        return F.filter(
            ordered, lambda anchor, i: ~_same_kmer(anchor, F.get(ordered, i - 1))
        )

    return let(F.sort_array(anchors), deduplicate)


def _merge_anchors(first: Column, second: Column) -> Column:
    """Merge both texts' distinct k-mers in hash order, so a shared k-mer's anchors are adjacent."""
    flagged = F.transform(
        _first_occurrences(second), lambda anchor: anchor.bitwiseOR(_SECOND_TEXT_FLAG)
    )
    return F.sort_array(F.concat(_first_occurrences(first), flagged))


def _map_shared_kmers(
    merged: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func`` to the two positions of each shared k-mer."""

    def apply_if_shared(anchor: Column, index: Column) -> Column:
        previous = F.get(merged, index - 1)
        result = func(anchor_position(previous), anchor_position(anchor))
        return F.when(_same_kmer(anchor, previous), result)

    return F.array_compact(F.transform(merged, apply_if_shared))


def matches(first: Column, second: Column) -> Column:
    """Return the k-mers shared by two anchor arrays, using the first occurrence in each text.

    Each match has its ``position`` in the first text and the ``shift`` to its position in the
    second. Matches from the same shared passage have the same shift.
    """

    def build_match(first_pos: Column, second_pos: Column) -> Column:
        return F.struct(
            first_pos.alias("position"), (second_pos - first_pos).alias("shift")
        )

    return F.sort_array(
        let(
            _merge_anchors(first, second),
            lambda merged: _map_shared_kmers(merged, build_match),
        )
    )


def shared_spans(
    first: Column, second: Column, scheme: Syncmers = Syncmers()
) -> Column:
    """Return shared byte ranges: ``start`` and ``end`` in the first text, ``shift`` to the second.

    A span is a run of :func:`matches` with the same shift whose k-mers overlap or are adjacent. Its
    end is exclusive. If a shared passage's k-mers have no earlier occurrences, its span misses
    fewer than ``k - s`` bytes at each edge. A text hashed whole into a single anchor is treated as
    ``k`` bytes long.
    """

    def merge_into_spans(ordered: Column) -> Column:
        def find_boundaries(direction: int) -> Column:
            def is_boundary(match: Column, index: Column) -> Column:
                neighbor = F.get(ordered, index + direction)
                is_contiguous = (
                    F.abs(neighbor["position"] - match["position"]) <= scheme.k
                )
                return ~(
                    is_contiguous & (neighbor["shift"] == match["shift"])
                ).eqNullSafe(True)

            return F.filter(ordered, is_boundary)

        def build_span(head: Column, tail: Column) -> Column:
            start = head["position"]
            end = tail["position"] + scheme.k
            return F.struct(
                start.alias("start"), end.alias("end"), head["shift"].alias("shift")
            )

        return F.sort_array(
            F.zip_with(find_boundaries(-1), find_boundaries(1), build_span)
        )

    def key_by_shift(match: Column) -> Column:
        return F.struct(
            match["shift"].alias("shift"), match["position"].alias("position")
        )

    return let(
        F.sort_array(F.transform(matches(first, second), key_by_shift)),
        merge_into_spans,
    )


def likeness(first: Column, second: Column) -> Column:
    """Return the fraction (0 to 1) of two texts' distinct anchors that are aligned.

    A match is aligned if its shift is zero or equals that of another match. Shared passages thus
    count even when moved, while an isolated common phrase does not. Two empty texts score 1.
    """

    def count_aligned(shifts: Column) -> Column:
        def is_aligned(shift: Column, index: Column) -> Column:
            prev_shift = F.get(shifts, index - 1)
            next_shift = F.get(shifts, index + 1)
            return (shift == 0) | (shift == prev_shift) | (shift == next_shift)

        return F.size(F.filter(shifts, is_aligned))

    def compute_similarity(merged: Column) -> Column:
        n_aligned = let(
            F.sort_array(_map_shared_kmers(merged, operator.sub)), count_aligned
        )
        return F.when(F.size(merged) > 0, 2 * n_aligned / F.size(merged)).otherwise(1.0)

    return let(_merge_anchors(first, second), compute_similarity)


def with_fingerprints(
    docs: DataFrame, scheme: Syncmers = Syncmers(), prefix: str = ""
) -> DataFrame:
    """Add ``anchors`` and ``fingerprint`` columns for the full ``text``, without a shuffle.

    ``prefix`` is prepended to all three column names, to support rows with multiple texts.

    Identical texts get identical fingerprints; null or empty texts get an empty one. If several
    s-mers tie for the minimum hash, the k-mer is selected when any of them is at an edge. Duplicate
    rows and null ids are preserved, empty input produces no rows, and existing columns with the
    output names are overwritten.
    """
    anchored = docs.withColumn(
        f"{prefix}anchors", scheme.anchors(docs[f"{prefix}text"])
    )
    return anchored.withColumn(
        f"{prefix}fingerprint", fingerprint(anchored[f"{prefix}anchors"])
    )
