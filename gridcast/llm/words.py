"""Vectorized tokenization of text batches into word hashes, with no per-word Python loop."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridcast.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    find_runs,
    mix64,
)

WHITE_SPACE = " \t\n\v\f\r"
CHUNK_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. Text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    first_bytes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def of_text(self, text_index: int) -> np.ndarray:
        """Return the word hashes of one text."""
        return self.hashes[self.offsets[text_index] : self.offsets[text_index + 1]]

    def stems(self, length: int) -> np.ndarray:
        """Hash each word's first ``length`` bytes (at most 7). All shorter words share one hash."""
        stems = self.first_bytes & _LOW_BYTES[length]
        stems[stems <= _LOW_BYTES[length - 1]] = 0
        return mix64(stems | np.uint64(length << 56))

    def span_hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Compute a position-independent 64-bit rolling hash of each span of words."""
        num_words = len(self.hashes)
        powers = np.cumprod(np.full(num_words, _BASE, np.uint64))
        inverses = np.cumprod(np.full(num_words, pow(_BASE, -1, 1 << 64), np.uint64))
        prefix_sums = np.zeros(num_words + 1, np.uint64)
        np.cumsum(self.hashes * powers, out=prefix_sums[1:])
        return mix64(
            (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverses[starts]
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles and each text's offset into them.

        A text with fewer words yields a single shingle, or none if it has no words.
        """
        lengths = np.minimum(self.sizes, width)
        counts = np.where(lengths > 0, self.sizes - lengths + 1, 0)
        hashes = self.span_hashes(
            concat_ranges(self.offsets[:-1], counts), np.repeat(lengths, counts)
        )
        return hashes, sizes_to_offsets(counts)


def distinct_per_text(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate hashes within each text and return them with their text indices."""
    hashes = hashes.copy()
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    text_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    is_first = run_start_mask(text_indices, hashes)
    return hashes[is_first], text_indices[is_first]


def text_chunks(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = CHUNK_BYTES,
    max_rows: int = 1 << 16,
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``max_bytes`` of ``text`` to bound task memory. No text is split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        byte_buckets = sizes_to_offsets(sizes)[:-1] // max_bytes
        row_buckets = np.arange(len(batch)) // max_rows
        for start, num_rows in zip(*find_runs(byte_buckets, row_buckets)):
            yield batch.slice(start, num_rows)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and each text's offset. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array, separators: str = WHITE_SPACE) -> Words:
    """Tokenize texts on ASCII ``separators``, lowercasing ASCII letters only."""
    translation_table = bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )
    data, text_starts = utf8_bytes(
        pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
    )
    normalized = data.tobytes().translate(translation_table) + b" " * 8
    in_word = np.frombuffer(normalized, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    # Words are hashed eight bytes at a time, and most need only one such step.
    windows = np.ndarray(len(normalized) - 7, "<u8", normalized, strides=(1,))
    first_bytes = windows[starts] & _LOW_BYTES[np.minimum(lengths, 8)]
    hashes = mix64(first_bytes) + lengths.astype(np.uint64)
    long_words = np.flatnonzero(lengths > 8)
    steps = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, steps)
    offsets = 8 * concat_ranges(np.ones_like(steps), steps)
    tail_bytes = (
        windows[starts[word_indices] + offsets]
        & _LOW_BYTES[np.minimum(lengths[word_indices] - offsets, 8)]
    )
    np.add.at(hashes, word_indices, mix64(tail_bytes ^ mix64(offsets)))
    return Words(mix64(hashes), first_bytes, np.searchsorted(starts, text_starts))


def split_terms(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase runs of Unicode letters and digits."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pN\pM]", " "
    )
    return split_words(
        normalized, "".join(c for c in map(chr, range(128)) if not c.isalnum())
    )
