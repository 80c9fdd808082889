"""Detect benchmark contamination, including paraphrases, using latent semantic retrieval.

Every document passage is compared by cosine similarity with the passages of a block of benchmark
items. This ignores word order and tolerates substitutions, so it is only used to generate
candidates. A candidate is confirmed if the item's words appear in order in the document, with gaps
allowed, or if half of them do and the item's answer is also present. A partial match is enough if
it covers one of the item's passages or a long contiguous run of its words.

Very short items barely affect a passage's vector and would match everywhere if gaps were allowed.
They are looked up by the hash of their words instead and must match contiguously.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gridcast.llm.arrays import to_record_batch, sizes_to_offsets, run_start_mask
from gridcast.llm.grouping import exclude_doc_ids
from gridcast.llm.latent_space import STRIP_WORDS, Passages, fit_term_vectors
from gridcast.llm.words import Words, split_terms, text_chunks
from gridcast.llm.workspace import materialize, scratch_tables
from gridcast.operators.skew import with_running_totals
from gridcast.sources.folders import create_empty_table

# Number of trailing words used as a fallback answer when an item has none.
CLOSING_WORDS = 5
# Shorter items are as likely to be common phrases as leaks, so by default they drop no documents.
MIN_ITEM_WORDS = 6
# Number of cosine similarities a task holds in memory at once.
COSINE_BATCH_SIZE = 2_000_000

_MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "lcs_share": pa.float64(),
        "answer_found": pa.bool_(),
        "cosine": pa.float64(),
        "item_words": pa.int64(),
    }
)


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for candidate generation and match verification.

    A candidate passage needs a similarity of at least ``cosine`` with an item passage. Its
    projection onto that passage must also reach ``extent`` times the item passage's norm, which
    rules out passages that share only one rare word.

    A candidate matches if the longest common subsequence (LCS) covers a fraction ``lcs`` of the
    item's words, or ``lcs_with_answer`` when the answer is nearby. It also matches if it covers
    ``lcs`` of a full item passage or contains ``run_words`` consecutive words of the item. Items
    shorter than ``min_words`` must match verbatim.
    """

    cosine: float = 0.25
    extent: float = 0.4
    lcs: float = 0.7
    lcs_with_answer: float = 0.5
    min_words: int = 8
    run_words: int = STRIP_WORDS


def common_subsequence_length(first: Sequence[int], second: Sequence[int]) -> int:
    """Return the longest common subsequence length using bit-parallel dynamic programming."""
    position_masks: dict[int, int] = {}
    for pos, word in enumerate(first):
        position_masks[word] = position_masks.get(word, 0) | 1 << pos
    row = full_mask = (1 << len(first)) - 1
    for word in second:
        if matched := row & position_masks.get(word, 0):
            row = (row + matched | row - matched) & full_mask
    return len(first) - row.bit_count()


class ItemBlock:
    """An in-memory search index over one block of benchmark items."""

    def __init__(
        self, items: pa.RecordBatch, term_vectors: np.ndarray, limits: Thresholds
    ):
        self.ids = items["item_id"].to_pylist()
        self.limits = limits
        self.words = split_terms(items["text"])
        self.answers = split_terms(items["answer"])
        self.term_vectors = term_vectors
        passages = Passages.of(self.words)
        vectors = passages.project(term_vectors)
        norms = np.linalg.norm(vectors, axis=1)
        usable = (norms > 0) & (self.words.sizes[passages.owners] >= limits.min_words)
        self.owners = passages.owners[usable]
        self.starts = passages.starts[usable]
        self.lengths = norms[usable]
        self.directions = vectors[usable].T / norms[usable]
        self.short = defaultdict(list)
        for item in np.flatnonzero(
            (0 < self.words.sizes) & (self.words.sizes < limits.min_words)
        ):
            self.short[self.words.of_text(item).tobytes()].append(item)
        unique_items = np.array([indices[0] for indices in self.short.values()], int)
        self.short_sizes = np.unique(self.words.sizes[unique_items]).tolist()
        spans = self.words.offsets[unique_items], self.words.sizes[unique_items]
        self.short_hashes = self.words.span_hashes(*spans)

    def _verbatim(self, words: Words) -> set[tuple[int, int]]:
        """Return (document index, item index) pairs for verbatim matches of short items."""
        matches, doc_idx = set(), words.owners
        for size in self.short_sizes:
            starts = np.flatnonzero(
                np.arange(len(doc_idx)) + size <= words.offsets[doc_idx + 1]
            )
            for pos in starts[
                pd.Index(words.span_hashes(starts, size)).isin(self.short_hashes)
            ]:
                items = self.short.get(words.hashes[pos : pos + size].tobytes(), [])
                matches.update((doc_idx[pos], item) for item in items)
        return matches

    def _candidates(self, passages: Passages) -> Iterator[tuple[int, int, int, float]]:
        """Yield (document index, item index, estimated item start, best cosine) per candidate."""
        vectors = passages.project(self.term_vectors)
        norms = np.linalg.norm(vectors, axis=1)
        batch_size = 1 + COSINE_BATCH_SIZE // (1 + len(self.lengths))
        for offset in range(0, len(vectors), batch_size):
            projections = vectors[offset : offset + batch_size] @ self.directions
            mask = (
                projections
                >= self.limits.cosine * norms[offset : offset + batch_size, None]
            )
            mask &= projections >= self.limits.extent * self.lengths
            rows, columns = np.unravel_index(np.flatnonzero(mask), mask.shape)
            cosines, rows = (
                projections[rows, columns] / norms[rows + offset],
                rows + offset,
            )
            starts = passages.starts[rows] - self.starts[columns]
            candidates = passages.owners[rows], self.owners[columns], starts
            order = np.lexsort((-cosines, *candidates))
            best = order[run_start_mask(*(column[order] for column in candidates))]
            yield from zip(
                *(column[best].tolist() for column in (*candidates, cosines))
            )

    def _holds_part(
        self, item_words: np.ndarray, region: np.ndarray, start: int
    ) -> bool:
        """Check whether ``region`` has a long run or a passage of an item aligned at ``start``."""
        min_run = self.limits.run_words
        size = 2 * STRIP_WORDS
        region_bytes = region.tobytes()
        prefix_hits = sizes_to_offsets(np.isin(item_words, region))
        run_starts = np.flatnonzero(
            prefix_hits[min_run:] - prefix_hits[:-min_run] == min_run
        )
        if any(
            item_words[pos : pos + min_run].tobytes() in region_bytes
            for pos in run_starts
        ):
            return True
        last_start = len(item_words) - size
        for pos in (
            [*range(0, last_start, STRIP_WORDS), last_start] if last_start > 0 else []
        ):
            window = region[max(start + pos - size, 0) : max(start + pos + 2 * size, 0)]
            lcs = common_subsequence_length(
                item_words[pos : pos + size].tolist(), window.tolist()
            )
            if lcs >= self.limits.lcs * size:
                return True
        return False

    def matches(self, docs: pa.RecordBatch) -> Iterator[tuple]:
        """Yield the verified matches across all passages of ``docs``."""
        words = split_terms(docs["text"])
        doc_ids = docs["doc_id"].to_pylist()
        min_partial_lcs = min(self.limits.run_words, self.limits.lcs * 2 * STRIP_WORDS)
        for doc, item, start, cosine in self._candidates(Passages.of(words)):
            item_words = self.words.of_text(item)
            answer = self.answers.of_text(item)
            margin = 2 * STRIP_WORDS + len(item_words) // 4 + len(answer)
            region = words.of_text(doc)[
                max(start - margin, 0) : start + len(item_words) + margin
            ]
            lcs = common_subsequence_length(item_words.tolist(), region.tolist())
            lcs_share = lcs / len(item_words)
            answer = answer if len(answer) else item_words[-CLOSING_WORDS:]
            answer_found = answer.tobytes() in region.tobytes()
            if lcs_share >= (
                self.limits.lcs_with_answer if answer_found else self.limits.lcs
            ) or (
                lcs >= min_partial_lcs
                and self._holds_part(item_words, region, min(start, margin))
            ):
                yield doc_ids[doc], self.ids[
                    item
                ], lcs_share, answer_found, cosine, len(item_words)
        for doc, item in self._verbatim(words):
            answer_found = (
                self.answers.of_text(item).tobytes() in words.of_text(doc).tobytes()
            )
            yield doc_ids[doc], self.ids[
                item
            ], 1.0, answer_found, None, self.words.sizes[item]


def _build_item_blocks(benchmark: DataFrame, block_bytes: int) -> DataFrame:
    """Deduplicate items, drop those without words, and assign each to a ``block``.

    A block may exceed ``block_bytes`` by at most one item.
    """
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = benchmark.where(F.col("text").rlike(r"[\pL\pN]")).select(
        F.col("item_id").cast("long"), "text", answer.cast("string").alias("answer")
    )
    item_bytes = F.octet_length(F.concat_ws("", "text", "answer"))
    bucket = F.pmod(F.xxhash64("text", "item_id"), F.lit(1024))
    deduped = items.distinct().withColumn("pool", F.lit(0))
    totals = with_running_totals(
        deduped, ["pool"], items.columns, bucket, {"bytes": item_bytes}
    )
    block = F.floor((F.col("bytes") - item_bytes) / block_bytes)
    return totals.select(*items.columns, block.alias("block"))


def _find_item_matches(
    texts: DataFrame,
    items: pa.RecordBatch,
    term_vectors: np.ndarray,
    thresholds: Thresholds,
) -> DataFrame:
    block_broadcast = texts.sparkSession.sparkContext.broadcast((items, term_vectors))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = ItemBlock(*block_broadcast.value, thresholds)
        for chunk in text_chunks(batches):
            yield to_record_batch(block.matches(chunk), _MATCH_SCHEMA)

    return texts.mapInArrow(search_partition, from_arrow_schema(_MATCH_SCHEMA))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: Thresholds = Thresholds(),
    rank: int = 160,
    passes: int = 1,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return one row per matching (document, benchmark item) pair. Clean documents are omitted.

    ``benchmark`` has ``item_id``, ``text`` and an optional ``answer``. The result has ``doc_id``,
    ``item_id``, ``item_words`` and the best match's ``lcs_share``, ``answer_found`` and ``cosine``
    (null for short items). The corpus is never shuffled. It is scanned once for the IDF, once for
    each of the SVD ``passes``, and once per broadcast block of ``block_bytes`` of benchmark text.

    Texts and items are never truncated. Null or empty values and empty tables produce no matches.
    Ties on ``lcs_share`` prefer a match with the answer, then the higher cosine. Documents with a
    null id are skipped, while items with a null id are still reported. Duplicate rows count once,
    and other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text").where(
        "doc_id IS NOT NULL"
    )
    with scratch_tables(spark) as store:
        items = store(_build_item_blocks(benchmark, block_bytes))
        last_block = items.agg(F.max("block")).first()[0]
        if last_block is None:
            return create_empty_table(spark, from_arrow_schema(_MATCH_SCHEMA))
        term_vectors = fit_term_vectors(texts, items, rank, passes)
        matches = []
        for block_id in range(last_block + 1):
            block = items.where(F.col("block") == block_id).toArrow().combine_chunks()
            for batch in block.to_batches():
                matches.append(
                    store(_find_item_matches(texts, batch, term_vectors, thresholds))
                )
        cosine = F.round("cosine", 3).alias("cosine")
        best = F.max(F.struct("lcs_share", "answer_found", cosine, "item_words"))
        pairs = (
            reduce(DataFrame.union, matches)
            .groupBy("doc_id", "item_id")
            .agg(best.alias("best"))
        )
        return materialize(pairs.select("doc_id", "item_id", "best.*"), "contamination")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_item_words: int = MIN_ITEM_WORDS
) -> DataFrame:
    """Drop all rows whose ``doc_id`` matches an item of at least ``min_item_words`` words.

    All input columns are preserved.
    """
    matches = find_contamination(docs, benchmark)
    return exclude_doc_ids(docs, matches.where(F.col("item_words") >= min_item_words))
