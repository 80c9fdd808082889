"""Match a document to the earliest document that shares a pair of its seeds.

Each line of an edited passage may also appear in an unrelated earlier document. The first
occurrences of its seeds are then scattered across the corpus, and none identifies the passage's
source. However, two seeds half a passage apart rarely co-occur in any other document. Such pairs
are used as composite keys and joined to their first occurrence like single seeds, which keeps the
cost linear regardless of how frequent a line is.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.arrays import sizes_to_offsets, concat_ranges, find_runs, mix64
from gridcast.llm.postings import Occurrences, find_repeated_occurrences
from gridcast.llm.workspace import Store
from gridcast.operators.skew import repartition_for_compute

# Number of seeds a task pairs at a time, and the number of seeds per join bucket.
_CHUNK_SEEDS = 100_000


def _group_by_document(seeds: DataFrame, passages: DataFrame) -> DataFrame:
    """Collect each document's seeds and passages by position. Only passages have ``end > 0``."""
    end = F.col("first_word") + F.col("n_words")
    rows = seeds.select("doc_id", "position", F.lit(0).alias("end"), "key", "first_doc")
    rows = rows.union(
        passages.select("doc_id", F.col("first_word") - 1, end, F.lit(0), F.lit(0))
    )
    entries = F.sort_array(
        F.collect_list(F.struct("position", "end", "key", "first_doc"))
    )
    return (
        repartition_for_compute(rows, ["doc_id"])
        .groupBy("doc_id")
        .agg(entries.alias("marks"))
    )


def _build_seed_pairs(
    docs: pa.RecordBatch, gaps: range, seed_words: int
) -> Occurrences:
    """Build the pairs of seeds whose distance is in ``gaps``.

    A pair's position encodes both the first seed's position and the gap. Pairs that are already
    matched are skipped: seeds with the same first document already point to their first
    co-occurrence, and seeds within one passage have been matched to its source.
    """
    positions, ends, keys, first_docs = (
        field.to_numpy() for field in docs["marks"].flatten().flatten()
    )
    doc_indices = docs["marks"].value_parent_indices().to_numpy()
    covered_until = np.maximum.accumulate((doc_indices << 32) + ends)
    seeds = np.flatnonzero(ends == 0)
    global_pos = (doc_indices << 32) + positions
    low, high = (
        global_pos[seeds].searchsorted(global_pos[seeds] + gap)
        for gap in (gaps.start, gaps.stop)
    )
    left = np.repeat(seeds, high - low)
    right = seeds[concat_ranges(low, high - low)]
    is_new = (first_docs[left] != first_docs[right]) & (
        global_pos[right] + seed_words > covered_until[left]
    )
    left, right = left[is_new], right[is_new]
    pair_positions = positions[left] * len(gaps) + (
        positions[right] - positions[left] - gaps.start
    )
    pair_keys = mix64(keys[left]) ^ keys[right].view(np.uint64)
    return pair_keys, docs["doc_id"].to_numpy()[doc_indices[left]], pair_positions


def match_seed_pairs(
    seeds: DataFrame, passages: DataFrame, seed_words: int, min_words: int, store: Store
) -> DataFrame:
    """Match both seeds of each pair to their first co-occurrence, if it is in another document.

    The columns are ``doc_id``, ``position``, ``source_doc_id``, ``source_position`` and ``length``.
    """
    gaps = range(min_words // 2 - seed_words, min_words // 2 + seed_words)

    def generate_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Occurrences]:
        for batch in batches:
            chunk_ids = (
                sizes_to_offsets(batch["marks"].value_lengths().to_numpy())[:-1]
                // _CHUNK_SEEDS
            )
            for start, size in zip(*find_runs(chunk_ids)):
                yield _build_seed_pairs(batch.slice(start, size), gaps, seed_words)

    def decode_pair_sql(position_col: str) -> str:
        first_sql = f"int({position_col} div {len(gaps)})"
        return f"array({first_sql}, {first_sql} + {position_col} % {len(gaps)} + {gaps.start})"

    n_buckets = seeds.count() // _CHUNK_SEEDS
    pairs = find_repeated_occurrences(
        _group_by_document(seeds, passages), generate_occurrences, n_buckets, store
    )
    positions = F.arrays_zip(
        F.expr(decode_pair_sql("position")), F.expr(decode_pair_sql("first_position"))
    )
    return pairs.filter("doc_id != first_doc").select(
        "doc_id",
        F.col("first_doc").alias("source_doc_id"),
        F.inline(positions).alias("position", "source_position"),
        F.lit(seed_words).alias("length"),
    )
