"""A corpus-wide self-join on hashed keys, such as shingles or seeds, most of which occur once.

A corpus has about as many keys as words, too many to shuffle as individual rows. They are shuffled
as packed arrays, one row per text chunk and hash bucket, and only repeated keys are exploded.

The bucket count grows with the corpus while the chunk size is fixed, so packed rows would
eventually shrink to a single key. Each chunk is therefore partitioned into at most ``FAN_OUT``
buckets, which are partitioned again as in a radix sort. Two rounds reach 268 million buckets.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from gridcast.llm.arrays import sizes_to_offsets, find_runs, mix64, to_list_array
from gridcast.llm.words import text_chunks, utf8_bytes
from gridcast.llm.workspace import Store
from gridcast.operators.skew import repartition_for_compute

# Maps texts to the unsigned 64-bit key, text index and position of each occurrence.
KeyFinder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]
# Like a KeyFinder result, with document ids instead of text indices.
Occurrences = tuple[np.ndarray, np.ndarray, np.ndarray]

BUCKET_TEXT_BYTES = 6 << 20
LIST_LENGTH = 4096
FAN_OUT = 1 << 14
TASK_BUCKETS = 16
_PACKED_DTYPES = {
    "keys": np.uint64,
    "docs": np.int64,
    "positions": np.int32,
    "weights": np.int64,
}
_PACKED_SCHEMA = ", ".join(
    ["bucket long", *[f"{name} binary" for name in _PACKED_DTYPES]]
)
_POSTING_LIST_SCHEMA = (
    "key long, occurrences long, first_doc long, first_position int, awaited boolean,"
    " doc_id array<long>, position array<int>"
)


def _duplicate_mask(keys: np.ndarray) -> np.ndarray:
    ordered = np.sort(keys)
    return pd.Series(keys).isin(ordered[1:][ordered[1:] == ordered[:-1]]).to_numpy()


def _pack(
    keys: np.ndarray,
    docs: np.ndarray,
    positions: np.ndarray,
    fan_out: int,
    lanes: int = 1,
    weights: np.ndarray | int = 1,
    first_bucket: int = 0,
) -> pa.RecordBatch:
    """Partition a chunk's occurrences into ``fan_out`` buckets, pre-aggregating repeated keys.

    Only the first occurrence of a repeated key goes to the key's hash bucket, carrying the total
    weight. The rest get zero weight and go to a bucket salted per chunk. If more rounds follow,
    each key maps to ``lanes`` adjacent buckets, and each chunk picks one of them by hash.
    """
    weights = np.broadcast_to(weights, len(keys)).astype(np.int64)
    dup_idx = np.flatnonzero(_duplicate_mask(keys) | (weights == 0))
    dup_idx = dup_idx[np.lexsort((positions[dup_idx], docs[dup_idx], keys[dup_idx]))]
    starts, counts = find_runs(keys[dup_idx])
    first = dup_idx[starts]
    totals = np.add.reduceat(weights[dup_idx], starts)
    routing_keys = keys.copy()
    weights[dup_idx], routing_keys[dup_idx] = 0, np.repeat(
        keys[first] ^ mix64(~docs[first]), counts
    )
    weights[first], routing_keys[first] = totals, np.where(
        totals > 0, keys[first], routing_keys[first]
    )

    lane = int(mix64(docs).sum()) % lanes
    bucket = (routing_keys // np.uint64(lanes) % np.uint64(fan_out)).astype(
        np.min_scalar_type(fan_out)
    )
    order = np.argsort(bucket, kind="stable")
    starts, counts = find_runs(bucket[order])
    packed = {
        "bucket": first_bucket + lanes * bucket[order[starts]].astype(np.int64) + lane
    }
    for (name, dtype), column in zip(
        _PACKED_DTYPES.items(), (keys, docs, positions, weights)
    ):
        values = column.astype(dtype, copy=False)[order]
        byte_offsets = (sizes_to_offsets(counts) * values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
        packed[name] = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return pa.record_batch(packed)


def _unpack(bucket: pa.Table) -> list[np.ndarray]:
    """Unpack a bucket's rows into arrays of keys, document ids, positions and weights."""
    return [
        np.concatenate([utf8_bytes(chunk)[0] for chunk in bucket[name].chunks]).view(
            dtype
        )
        for name, dtype in _PACKED_DTYPES.items()
    ]


def _group_by_bucket(packed: DataFrame, n_buckets: int) -> GroupedData:
    return repartition_for_compute(
        packed, ["bucket"], n_buckets // TASK_BUCKETS
    ).groupBy("bucket")


def _redistribute_buckets(buckets: GroupedData, fan_out: int, lanes: int) -> DataFrame:
    """Run another partitioning round, narrowing each key's weight to ``lanes`` buckets."""

    def repack_bucket(bucket: pa.Table) -> pa.Table:
        *entries, weights = _unpack(bucket)
        first_bucket = (
            bucket["bucket"][0].as_py() // (fan_out * lanes) * fan_out * lanes
        )
        return pa.Table.from_batches(
            [_pack(*entries, fan_out, lanes, weights, first_bucket)]
        )

    return buckets.applyInArrow(repack_bucket, _PACKED_SCHEMA)


def _build_posting_lists(bucket: pa.Table) -> pa.Table:
    """Build posting lists for a bucket's repeated keys. Salted lists have 0 ``occurrences``."""
    keys, docs, positions, weights = _unpack(bucket)
    idx = np.flatnonzero(_duplicate_mask(keys) | (weights != 1))
    idx = idx[np.lexsort((positions[idx], docs[idx], keys[idx], weights[idx] == 0))]
    keys = keys[idx]
    docs = docs[idx]
    positions = positions[idx]
    weights = weights[idx]
    starts, counts = find_runs(keys, weights == 0)
    totals = np.add.reduceat(weights, starts, dtype=np.int64)
    run_ids = np.repeat(np.arange(len(starts)), counts)
    list_starts, lengths = find_runs(run_ids, np.arange(len(keys)) // LIST_LENGTH)
    list_run_ids = run_ids[list_starts]
    return pa.table(
        {
            "key": keys[list_starts].view(np.int64),
            "occurrences": totals[list_run_ids],
            "first_doc": docs[starts[list_run_ids]],
            "first_position": positions[starts[list_run_ids]],
            "awaited": (totals > counts)[list_run_ids]
            & (list_starts == starts[list_run_ids]),
            "doc_id": to_list_array(docs, sizes_to_offsets(lengths)),
            "position": to_list_array(positions, sizes_to_offsets(lengths)),
        }
    )


def find_repeated_keys(
    texts: DataFrame,
    find_keys: KeyFinder,
    store: Store,
    bucket_bytes: int = BUCKET_TEXT_BYTES,
) -> DataFrame:
    """Return one row per occurrence of every key that occurs more than once in the corpus.

    The columns are ``key``, ``doc_id``, ``position``, the key's exact count in ``occurrences``, and
    its earliest occurrence in ``first_doc`` and ``first_position``. Each bucket holds the keys for
    ``bucket_bytes`` of text. Even a hot key sends only one entry per chunk to its hash bucket.
    """
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def extract_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[Occurrences]:
        for chunk in text_chunks(batches):
            keys, text_idx, positions = find_keys(chunk["text"])
            yield keys, chunk["doc_id"].to_numpy()[text_idx], positions

    return find_repeated_occurrences(
        texts, extract_occurrences, text_bytes // bucket_bytes, store
    )


def find_repeated_occurrences(
    df: DataFrame,
    occurrences: Callable[[Iterator[pa.RecordBatch]], Iterator[Occurrences]],
    n_buckets: int,
    store: Store,
) -> DataFrame:
    """Like :func:`find_repeated_keys`, for any DataFrame, using at least ``n_buckets`` buckets."""
    n_buckets += df.sparkSession.sparkContext.defaultParallelism
    n_rounds = max(math.ceil(math.log(n_buckets, FAN_OUT)), 1)
    fan_out = math.ceil(n_buckets ** (1 / n_rounds))
    first_lanes, *later_lanes = (
        fan_out**remaining for remaining in reversed(range(n_rounds))
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_pack(*chunk, fan_out, first_lanes) for chunk in occurrences(batches))

    by_bucket = _group_by_bucket(df.mapInArrow(pack_batches, _PACKED_SCHEMA), n_buckets)
    for lanes in later_lanes:
        by_bucket = _group_by_bucket(
            _redistribute_buckets(by_bucket, fan_out, lanes), n_buckets
        )
    posting_lists = store(
        by_bucket.applyInArrow(_build_posting_lists, _POSTING_LIST_SCHEMA)
    )

    summary_cols = ["key", "occurrences", "first_doc", "first_position"]
    salted = posting_lists.where("occurrences = 0").select("key", "doc_id", "position")
    enriched = salted.join(posting_lists.where("awaited").select(*summary_cols), "key")
    combined = (
        posting_lists.where("occurrences > 0").drop("awaited").unionByName(enriched)
    )
    return combined.select(*summary_cols, F.inline(F.arrays_zip("doc_id", "position")))
