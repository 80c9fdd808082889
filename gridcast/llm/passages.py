"""Find exact and near-duplicate passages across documents using collinear chaining.

1. *Seeds* are minimizers: word n-grams with the minimum hash in a sliding window, so identical
   text yields identical seeds. Short seeds still match between edits. Long seeds link a passage to
   its source even when each of its lines also occurs elsewhere.
2. Each seed is joined to its first occurrence in the corpus, so a passage in a million documents
   produces a million document pairs rather than a quadratic number.
3. The matches for each document pair are chained in order, with a gap penalty.
4. Only the windows around candidate chains are extracted from the texts and aligned.
5. The first occurrences of an edited passage's seeds can be scattered across other documents. A
   second pass joins seed pairs to their first co-occurrence, then chains and aligns those matches.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gridcast.llm.arrays import to_record_batch, run_start_mask
from gridcast.llm.chaining import Anchor, align_chain, best_chains
from gridcast.llm.grouping import deduplicate_texts_by_id, with_group_aggregates
from gridcast.llm.postings import find_repeated_keys
from gridcast.llm.seed_pairs import match_seed_pairs
from gridcast.llm.words import split_words, text_chunks
from gridcast.llm.workspace import Store, materialize, scratch_tables
from gridcast.operators.skew import repartition_for_compute

# Approximate number of windows to extract from each fetched copy of a document.
WINDOWS_PER_FETCH = 4096

# The top two bits of a seed key encode the seed kind, which determines its width.
_KIND_SHIFT = 62
_CHAIN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "window": pa.list_(pa.int32()),
        "source_doc_id": pa.int64(),
        "source_window": pa.list_(pa.int32()),
        "anchors": pa.list_(pa.list_(pa.int32())),
    }
)
_EXCERPT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "window": pa.list_(pa.int32()),
        "at": pa.int64(),
        "text": pa.string(),
    }
)
_PASSAGE_SCHEMA = pa.schema(
    dict.fromkeys(
        "doc_id start end n_words source_doc_id source_start source_end edits".split(),
        pa.int64(),
    )
)
_ALIGNED_SCHEMA = _PASSAGE_SCHEMA.append(pa.field("first_word", pa.int64()))


def minimizers(hashes: np.ndarray, offsets: np.ndarray, window: int) -> np.ndarray:
    """Return the index of the minimum hash in each window within a text, leftmost on ties."""
    count = max(len(hashes) - window + 1, 0)
    min_hashes = hashes[:count].copy()
    min_offsets = np.zeros(count, np.int32)
    for step in range(1, window):
        min_offsets[hashes[step : step + count] < min_hashes] = step
        np.minimum(min_hashes, hashes[step : step + count], out=min_hashes)
    starts = np.arange(count)
    within_text = starts + window <= np.repeat(offsets[1:], np.diff(offsets))[:count]
    indices = (starts + min_offsets)[within_text]
    return indices[run_start_mask(indices)]


def _seed_shapes(seed_words: int, min_words: int) -> list[tuple[int, int]]:
    """Return ``(width, window)`` per seed kind; any ``width + window - 1`` words contain a seed.

    Medium seeds fit within the shortest passage. A long seed is a full passage by itself, so its
    first occurrence is never in a document with too little overlap.
    """
    medium_width = min_words * 3 // 4
    window = min_words - medium_width + 1
    return [(seed_words, seed_words), (medium_width, window), (min_words, window)]


def _find_seeds(
    seed_words: int, min_words: int, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words, seeds = split_words(texts), []
    for kind, (width, window) in enumerate(_seed_shapes(seed_words, min_words)):
        hashes, offsets = words.shingles(width)
        seed_idx = minimizers(hashes, offsets, window)
        text_idx = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(seed_idx, offsets))
        )
        keys = hashes[seed_idx] % (1 << _KIND_SHIFT) | kind << _KIND_SHIFT
        seeds.append((keys, text_idx, seed_idx - offsets[text_idx]))
    return tuple(map(np.concatenate, zip(*seeds)))


def _merge_seeds(x: np.ndarray, y: np.ndarray, lengths: np.ndarray) -> list[Anchor]:
    """Merge adjacent or overlapping seeds on the same diagonal into anchors."""
    sort_keys = ((y - x) << 32) + x
    order = np.argsort(sort_keys)
    sort_keys, max_ends = sort_keys[order], np.maximum.accumulate(
        (sort_keys + lengths)[order]
    )
    starts = np.flatnonzero(np.append(True, sort_keys[1:] > max_ends[:-1]))
    sizes = np.maximum.reduceat(max_ends, starts) - sort_keys[starts]
    return list(
        map(
            Anchor, x[order[starts]].tolist(), y[order[starts]].tolist(), sizes.tolist()
        )
    )


def _match_first_occurrences(
    seeds: DataFrame, seed_words: int, min_words: int
) -> DataFrame:
    """Match each seed to its first occurrence, excluding matches within the same document."""
    widths = F.lit([width for width, _ in _seed_shapes(seed_words, min_words)])
    return seeds.where("doc_id != first_doc").select(
        "doc_id",
        "position",
        F.col("first_doc").alias("source_doc_id"),
        F.col("first_position").alias("source_position"),
        widths[F.shiftrightunsigned("key", _KIND_SHIFT)].alias("length"),
    )


def _build_chains(matches: DataFrame, seed_words: int, min_words: int) -> DataFrame:
    """Build chains spanning at least half of ``min_words``, with the word windows to align."""

    def chain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = batch["seeds"].flatten().flatten()
            columns = [field.to_numpy().astype(np.int64) for field in fields]
            offsets = np.cumsum(batch["seeds"].value_lengths())[:-1]
            ids = (batch[name].to_pylist() for name in ("doc_id", "source_doc_id"))
            rows = []
            for doc_id, source_id, *seeds in zip(
                *ids, *(np.split(c, offsets) for c in columns)
            ):
                for chain in best_chains(
                    _merge_seeds(*seeds), seed_words - 1, min_words
                ):
                    x, y = (max(0, pos - min_words) for pos in chain[0][:2])
                    x_end, y_end = (
                        pos + chain[-1].length + min_words for pos in chain[-1][:2]
                    )
                    anchors = [[a.x - x, a.y - y, a.length] for a in chain]
                    rows.append((doc_id, [x, x_end], source_id, [y, y_end], anchors))
            yield to_record_batch(rows, _CHAIN_SCHEMA)

    span = F.max(F.col("position") + F.col("length")) - F.min("position")
    match = F.struct("position", "source_position", "length")
    return (
        repartition_for_compute(matches, ["doc_id"])
        .groupBy("doc_id", "source_doc_id")
        .agg(F.collect_set(match).alias("seeds"), span.alias("span"))
        .where(F.col("span") >= min_words // 2)
        .mapInArrow(chain_batches, from_arrow_schema(_CHAIN_SCHEMA))
    )


def _word_spans(text: str) -> np.ndarray:
    """Return the start and end offsets of each word, in code points."""
    codes = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    is_whitespace = (codes == ord(" ")) | (codes >= ord("\t")) & (codes <= ord("\r"))
    return np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]).reshape(-1, 2)


def _extract_excerpts(texts: DataFrame, chains: DataFrame) -> DataFrame:
    """Extract the text and start offset of each distinct window."""

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            excerpts = (
                excerpt for doc in chunk.to_pylist() for excerpt in iter_excerpts(doc)
            )
            yield from (
                to_record_batch(rows, _EXCERPT_SCHEMA)
                for rows in batched(excerpts, 256)
            )

    def iter_excerpts(doc: dict) -> Iterator[tuple]:
        doc_spans = _word_spans(doc["text"])
        for window in doc["windows"]:
            spans = doc_spans[slice(*window)]
            yield doc["doc_id"], window, spans[0, 0], doc["text"][
                spans[0, 0] : spans[-1, 1]
            ]

    windows = chains.select("doc_id", "window").union(
        chains.select("source_doc_id", "source_window")
    )
    with_counts = with_group_aggregates(
        windows.distinct(), ["doc_id"], "window", windows=(F.sum, F.lit(1))
    )
    n_fetches = F.ceil(F.col("windows") / WINDOWS_PER_FETCH)
    salt = F.pmod(F.xxhash64("window"), n_fetches).alias("fetch")
    requests = with_counts.groupBy("doc_id", salt).agg(
        F.collect_list("window").alias("windows")
    )
    return texts.join(_with_shuffle_hint(requests), "doc_id").mapInArrow(
        extract_batches, from_arrow_schema(_EXCERPT_SCHEMA)
    )


def _with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join: the input grows with the corpus and far exceeds its on-disk size."""
    return df.hint("shuffle_merge")


def _align_batches(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Cache word spans: pairs arrive grouped by source, and an excerpt can have many alignments.
    word_spans = lru_cache(maxsize=2)(_word_spans)

    def to_char_span(
        excerpt: str, offset: int, start_word: int, end_word: int
    ) -> tuple[int, int]:
        spans = word_spans(excerpt)
        return offset + spans[start_word, 0], offset + spans[end_word - 1, 1]

    for chunk in text_chunks(batches):
        rows = []
        for pair in chunk.to_pylist():
            words, source_words = (
                pair[name].encode().lower().split() for name in ("text", "source_text")
            )
            for match in align_chain(
                words, source_words, [Anchor(*anchor) for anchor in pair["anchors"]]
            ):
                if (n_words := match.x_end - match.x) >= min_words:
                    span = to_char_span(pair["text"], pair["at"], match.x, match.x_end)
                    source_span = to_char_span(
                        pair["source_text"], pair["source_at"], match.y, match.y_end
                    )
                    row = (
                        pair["doc_id"],
                        *span,
                        n_words,
                        pair["source_doc_id"],
                        *source_span,
                    )
                    rows.append((*row, match.edits, pair["window"][0] + match.x))
        yield to_record_batch(rows, _ALIGNED_SCHEMA)


def _build_passages(
    texts: DataFrame, matches: DataFrame, seed_words: int, min_words: int, store: Store
) -> DataFrame:
    """Chain and align the matches into passages, each with its ``first_word`` index."""
    with scratch_tables(texts.sparkSession) as temp_store:
        chains = temp_store(_build_chains(matches, seed_words, min_words))
        excerpts = temp_store(_extract_excerpts(texts, chains))
        sources = excerpts.toDF(*[f"source_{name}" for name in excerpts.columns])
        pairs = chains.join(_with_shuffle_hint(excerpts), ["doc_id", "window"])
        pairs = pairs.join(
            _with_shuffle_hint(sources), ["source_doc_id", "source_window"]
        )
        return store(
            pairs.mapInArrow(
                partial(_align_batches, min_words), from_arrow_schema(_ALIGNED_SCHEMA)
            )
        )


def _drop_redundant_passages(
    first_pass: DataFrame, second_pass: DataFrame
) -> DataFrame:
    """Drop passages that cover no new words of their document.

    First-pass passages are compared with the retained passages from the same source, and
    second-pass passages with all retained passages.
    """

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        retained = (
            row
            for batch in batches
            for group in batch["found"]
            for row in drop_covered(group.as_py())
        )
        return (
            to_record_batch(rows, _PASSAGE_SCHEMA) for rows in batched(retained, 4096)
        )

    def drop_covered(passages: list[dict]) -> Iterator[tuple]:
        covered, covered_by_source = 0, defaultdict(int)
        for row in passages:
            mask = ((1 << row["n_words"]) - 1) << row["first_word"]
            if mask & ~(
                covered if row["further"] else covered_by_source[row["source_doc_id"]]
            ):
                covered |= mask
                covered_by_source[row["source_doc_id"]] |= mask
                yield tuple(row[name] for name in _PASSAGE_SCHEMA.names)

    combined = first_pass.withColumn("further", F.lit(False))
    combined = combined.union(second_pass.withColumn("further", F.lit(True)))
    rank = F.struct(-F.col("n_words"), "edits").alias("rank")
    ranked = F.sort_array(
        F.collect_list(F.struct("further", rank, *_ALIGNED_SCHEMA.names))
    )
    by_doc = combined.groupBy("doc_id").agg(ranked.alias("found"))
    return by_doc.mapInArrow(filter_batches, from_arrow_schema(_PASSAGE_SCHEMA))


def find_passages(
    docs: DataFrame, min_words: int = 50, seed_words: int = 5
) -> DataFrame:
    """Find passages of at least ``min_words`` that duplicate text in a document with a lower id.

    Returns one row per passage with ``doc_id``, ``start``, ``end``, ``n_words``,
    ``source_doc_id``, ``source_start``, ``source_end`` and ``edits``, the number of word-level
    edits, which is always below one per three words. Offsets are zero-based code points with an
    exclusive end. Words are split on ASCII whitespace, and A to Z are lowercased. Passages from
    different sources can overlap; duplicates within one document are not reported.

    An exact duplicate of at least 1.3 times ``min_words`` is always reported. A shorter or edited
    one needs shared seeds spanning half of ``min_words``. It can be missed if every pair of seeds
    about that far apart also co-occurs at that distance in an even earlier document that does not
    contain the passage.

    Null and short texts yield no passages, and long texts are not truncated. Rows with a null id
    are dropped, duplicate ids are deduplicated by keeping the maximum text, other columns are
    ignored, and empty input returns no rows.
    """
    if not 2 <= seed_words <= min_words // 2:
        raise ValueError("seed_words must be from 2 to half of min_words.")
    texts = deduplicate_texts_by_id(docs)
    with scratch_tables(docs.sparkSession) as store:
        seeds = find_repeated_keys(
            texts, partial(_find_seeds, seed_words, min_words), store
        )
        matches = _match_first_occurrences(seeds, seed_words, min_words)
        first_pass = _build_passages(texts, matches, seed_words, min_words, store)
        short_seeds = seeds.where(F.shiftrightunsigned("key", _KIND_SHIFT) == 0)
        matches = match_seed_pairs(
            short_seeds, first_pass, seed_words, min_words, store
        )
        second_pass = _build_passages(texts, matches, seed_words, min_words, store)
        return materialize(
            _drop_redundant_passages(first_pass, second_pass), "passages"
        )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the spans found by ``find_passages`` from ``text``, keeping only first occurrences.

    All rows and other columns are preserved, even if a text becomes empty.
    """
    text = F.col("row.text")

    def skip_span(acc: Column, span: Column) -> Column:
        gap = F.substr(text, acc["at"] + 1, span["start"] - acc["at"])
        retained = F.concat(acc["kept"], gap)
        offset = F.greatest(acc["at"], span["end"])
        return F.struct(retained.alias("kept"), offset.alias("at"))

    def append_tail(acc: Column) -> Column:
        return F.concat(acc["kept"], F.substr(text, acc["at"] + 1))

    spans = F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    spans_by_doc = passages.groupBy("doc_id").agg(spans)
    initial = F.struct(F.lit("").alias("kept"), F.lit(0).cast("long").alias("at"))
    cleaned_text = F.coalesce(
        F.aggregate("spans", initial, skip_span, append_tail), text
    )
    rows = docs.select(F.struct("*").alias("row"))
    joined = rows.join(spans_by_doc, F.col("row.doc_id") == F.col("doc_id"), "left")
    return joined.select(
        F.col("row").withField("text", cleaned_text).alias("row")
    ).select("row.*")
