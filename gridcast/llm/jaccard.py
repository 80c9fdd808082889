"""Exact Jaccard self-join on word shingles using rare-first prefix filtering (Xiao et al., 2008).

Under a global shingle ordering, two similar sets must share a shingle in their *prefixes*. Rare
shingles sort first, so prefixes seldom overlap by chance. Shingles that occur only once cannot
match, so they count toward the set size but are not stored. The rest are encoded as *tokens*:
integers that sort by the shingle's corpus frequency and then by its hash.

Large near-duplicate clusters also share prefixes, so the join runs in two rounds. The first
compares sets only against their group's lead block, which connects nearly all of them. The second
compares the remaining sets only if they are still in different components.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.arrays import from_list_array, sizes_to_offsets, concat_ranges
from gridcast.llm.components import connected_components, merge_labels
from gridcast.llm.grouping import (
    deduplicate_by_key,
    deduplicate_texts_by_id,
    with_group_aggregates,
    exclude_doc_ids,
)
from gridcast.llm.postings import find_repeated_keys
from gridcast.llm.tiles import (
    block_lists,
    compare_in_tiles,
    assign_blocks,
    exclude_most_common,
)
from gridcast.llm.words import CHUNK_BYTES, distinct_per_text, split_words, text_chunks
from gridcast.llm.workspace import (
    ARROW_BATCH_BYTES_CONF,
    Store,
    materialize,
    scratch_tables,
    session_setting,
)

# When sizing blocks, a set with more tokens than this counts as multiple documents.
DOC_TOKENS = 8192
SUFFIX_PARTS = 8
# Every word starts a shingle, so this much text produces about 10 MB of entries per bucket.
BUCKET_BYTES = 2 << 20


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes and the text index of each hash."""
    return distinct_per_text(*split_words(texts).shingles(width))


def _compute_set_sizes(texts: DataFrame, width: int) -> DataFrame:
    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            sizes = np.bincount(
                shingle_sets(chunk["text"], width)[1], minlength=len(chunk)
            )
            yield pa.record_batch({"id": chunk["doc_id"], "size": sizes})

    return texts.mapInArrow(count_shingles, "id long, size long")


def _build_token_sets(
    texts: DataFrame, sizes: DataFrame, width: int, percent: int, store: Store
) -> DataFrame:
    """Return the sorted ``tokens`` and ``prefix`` length of documents with a non-empty prefix."""

    def extract_shingles(chunk: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes, text_indices = shingle_sets(chunk, width)
        return hashes, text_indices, np.zeros(len(hashes), np.int32)

    # The top byte holds the frequency bucket (three per doubling); the other seven hold the hash.
    frequency_bucket = F.least(F.floor(3 * F.log2("occurrences")), F.lit(127))
    token = F.shiftleft(frequency_bucket, 56) + F.shiftrightunsigned("key", 8)
    min_overlap = F.expr(f"(size * {percent} + 99) div 100")
    return (
        find_repeated_keys(texts, extract_shingles, store, BUCKET_BYTES)
        .select(F.col("doc_id").alias("id"), token.alias("token"))
        .groupBy("id")
        .agg(F.sort_array(F.collect_list("token")).alias("tokens"))
        .join(sizes, "id")
        .withColumn("prefix", (F.size("tokens") - min_overlap + 1).cast("int"))
        .filter("prefix > 0")
    )


def _link_identical_sets(sets: DataFrame) -> DataFrame:
    """Return an edge from each duplicate set to the identical set with the smallest id."""
    digest = F.unhex(F.sha2(F.col("tokens").cast("string"), 256)).alias("digest")
    fully_shared_sets = sets.filter(F.size("tokens") == F.col("size")).select(
        "id", digest
    )
    with_min_id = with_group_aggregates(
        fully_shared_sets, ["digest"], "id", other=(F.min, "id")
    )
    return with_min_id.filter("id != other").select("id", "other")


def _prefix_postings(sets: DataFrame, percent: int) -> DataFrame:
    """Return the prefix tokens (``key``) that could be the first common token of a similar pair.

    ``reach`` is the maximum size of a matching set, given the number of tokens remaining from that
    position. It combines the length and positional filters. ``hub`` is the smallest id with the
    token in its prefix.
    """
    prefix = F.posexplode(F.slice("tokens", 1, F.col("prefix"))).alias("place", "key")
    max_match_size = F.expr(
        f"(held - place) * {100 + percent}L div {percent} - size"
    ).alias("reach")
    postings = sets.select("id", "size", F.size("tokens").alias("held"), prefix)
    with_key_stats = with_group_aggregates(
        postings.select("id", "key", "size", max_match_size),
        ["key"],
        "id",
        hub=(F.min, "id"),
        last=(F.max, "id"),
        smallest=(F.min, "size"),
        farthest=(F.max, "reach"),
    )
    candidates = with_key_stats.filter(
        "hub < last AND smallest <= reach AND size <= farthest"
    )
    return candidates.select("id", "key", "size", "reach", "hub")


class Tile:
    """The token sets of one tile, with an inverted index over their prefixes."""

    def __init__(self, sets: pa.Table, percent: int):
        self.percent = percent
        self.sizes = sets["size"].to_numpy()
        self.prefixes = sets["prefix"].to_numpy()
        tokens, self.offsets = from_list_array(sets["tokens"])
        vocabulary, self.tokens = np.unique(tokens, return_inverse=True)
        self.marks = np.zeros(len(vocabulary), bool)
        self.owners = np.repeat(np.arange(len(sets)), np.diff(self.offsets))
        self.by_set = self.owners * len(vocabulary) + self.tokens
        prefix_positions = concat_ranges(self.offsets[:-1], self.prefixes)
        self.index = prefix_positions[
            np.argsort(self.tokens[prefix_positions], kind="stable")
        ]
        self.index_tokens = self.tokens[self.index]

    def _own(self, probe: int) -> np.ndarray:
        return self.tokens[self.offsets[probe] : self.offsets[probe + 1]]

    def _reaches(
        self, overlap: np.ndarray, probe: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Check an overlap, or its upper bound, against the threshold using exact integer math."""
        return 100 * overlap >= self.percent * (
            self.sizes[probe] + self.sizes[candidates] - overlap
        )

    def candidates(self, probe: int, eligible: np.ndarray) -> np.ndarray:
        """Return ``eligible`` sets that pass the length, prefix, positional and suffix filters."""
        probe_tokens = self._own(probe)
        all_indices = np.arange(len(eligible))
        eligible = eligible & self._reaches(
            np.minimum(self.sizes, self.sizes[probe]), probe, all_indices
        )

        prefix = probe_tokens[: self.prefixes[probe]]
        starts = np.searchsorted(self.index_tokens, prefix)
        counts = np.searchsorted(self.index_tokens, prefix, "right") - starts
        probe_pos = np.repeat(np.arange(len(prefix)), counts)
        candidate_pos = self.index[concat_ranges(starts, counts)]
        hits = np.flatnonzero(eligible[self.owners[candidate_pos]])
        candidates, first_hit = np.unique(
            self.owners[candidate_pos[hits]], return_index=True
        )
        probe_pos = probe_pos[hits[first_hit]]
        candidate_pos = candidate_pos[hits[first_hit]]
        ends = self.offsets[candidates + 1]

        # Positional filter: nothing before the first common token is shared, so the shorter suffix bounds the overlap.
        passes_filter = self._reaches(
            np.minimum(len(probe_tokens) - probe_pos, ends - candidate_pos),
            probe,
            candidates,
        )
        candidates = candidates[passes_filter]
        probe_pos = probe_pos[passes_filter, None]
        ends = ends[passes_filter, None]

        # Suffix filter: split both suffixes at the same pivots; the smaller side bounds each part's overlap.
        probe_splits = (
            probe_pos
            + (len(probe_tokens) - probe_pos) * np.arange(SUFFIX_PARTS) // SUFFIX_PARTS
        )
        candidate_splits = np.searchsorted(
            self.by_set,
            candidates[:, None] * len(self.marks) + probe_tokens[probe_splits],
        )
        overlap_bounds = np.minimum(
            np.diff(probe_splits, append=len(probe_tokens)),
            np.diff(candidate_splits, append=ends),
        )
        return candidates[self._reaches(overlap_bounds.sum(axis=1), probe, candidates)]

    def verified(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` whose exact overlap with the probe meets the threshold."""
        lengths = self.offsets[candidates + 1] - self.offsets[candidates]
        self.marks[self._own(probe)] = True
        is_shared = self.marks[
            self.tokens[concat_ranges(self.offsets[candidates], lengths)]
        ]
        self.marks[self._own(probe)] = False
        overlaps = np.add.reduceat(
            is_shared, sizes_to_offsets(lengths)[:-1], dtype=np.int64
        )
        return candidates[self._reaches(overlaps, probe, candidates)]


def _link_tile(percent: int, sets: pa.Table) -> pa.Table:
    """Return the component merges found in a tile, skipping pairs that are already connected."""
    tile = Tile(sets, percent)
    ids, sides, components = (
        sets[name].to_numpy() for name in ("id", "side", "component_id")
    )
    labels = components.copy()
    for probe in range(len(sets)):
        eligible = (
            (sides == -sides[probe]) & (ids < ids[probe]) & (labels != labels[probe])
        )
        candidates = tile.candidates(probe, eligible) if eligible.any() else []
        batch_size = 2
        while len(candidates):
            merge_labels(
                labels, np.append(tile.verified(probe, candidates[:batch_size]), probe)
            )
            candidates = candidates[batch_size:]
            batch_size = 8 * batch_size
            candidates = candidates[labels[candidates] != labels[probe]]
    return pa.table({"id": components, "other": labels}).filter(components != labels)


def _build_bounded_lists(
    postings: DataFrame, blocks: DataFrame, extra_agg: Column
) -> DataFrame:
    bounds = F.min("size").alias("smallest"), F.max("reach").alias("farthest")
    return block_lists(postings, blocks, *bounds, extra_agg)


def _find_similar_pairs(
    sets: DataFrame, posting_lists: DataFrame, host_lists: DataFrame, percent: int
) -> DataFrame:
    size_filter = "guest.smallest <= host.farthest AND host.smallest <= guest.farthest"
    link_tile = partial(_link_tile, percent)
    return compare_in_tiles(
        posting_lists, host_lists, sets, link_tile, "id long, other long", size_filter
    )


def _build_lists_by_component(
    postings: DataFrame, members: DataFrame, block_docs: int, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Build per-block posting lists and their host subset, with separate blocks per large component."""
    component = F.col("component_id")
    with_total_load = with_group_aggregates(
        members, ["component_id"], "id", total=(F.sum, "load")
    )
    group_key = F.when(F.col("total") > block_docs, F.bitwise_not(component)).otherwise(
        F.col("hub")
    )
    blocks = assign_blocks(with_total_load, group_key, F.col("load"), block_docs)
    shared_component = F.when(
        F.min(component) == F.max(component), F.min(component)
    ).alias("component_id")
    posting_lists = store(_build_bounded_lists(postings, blocks, shared_component))
    return posting_lists, exclude_most_common(posting_lists, "component_id")


def _find_components(
    sets: DataFrame, percent: int, block_docs: int, store: Store
) -> DataFrame:
    """Compute the similarity graph's connected components. No pair is compared in both rounds."""
    duplicate_edges = store(_link_identical_sets(sets))
    postings = store(
        _prefix_postings(sets.join(duplicate_edges, "id", "left_anti"), percent)
    )
    load = F.ceil(F.max("size") / DOC_TOKENS).alias("load")
    members = postings.groupBy("id").agg(F.min("hub").alias("hub"), load)

    blocks = store(assign_blocks(members, F.col("hub"), F.col("load"), block_docs))
    posting_lists = _build_bounded_lists(postings, blocks, F.max("lead").alias("lead"))
    singletons = sets.withColumn("component_id", F.col("id"))
    edges = _find_similar_pairs(
        singletons, posting_lists, posting_lists.filter("lead"), percent
    )
    components = connected_components(duplicate_edges.union(edges), store)

    non_lead_blocks = blocks.filter("NOT lead")
    if non_lead_blocks.isEmpty():
        return components
    remaining = members.join(non_lead_blocks, "id", "left_semi").join(
        components, "id", "left"
    )
    remaining = store(
        remaining.withColumn("component_id", F.coalesce("component_id", "id"))
    )
    labeled_sets = sets.join(remaining.select("id", "component_id"), "id")
    edges = _find_similar_pairs(
        labeled_sets,
        *_build_lists_by_component(postings, remaining, block_docs, store),
        percent,
    )
    return connected_components(components.toDF("id", "other").union(edges), store)


def jaccard_components(
    docs: DataFrame, width: int = 5, percent: int = 75, block_docs: int = 128
) -> DataFrame:
    """Cluster documents with at least ``percent`` % Jaccard similarity on ``width``-word shingles.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the connected
    component. Text is split on ASCII whitespace, A to Z are lowercased, and shingles are compared
    by hash. ``block_docs`` bounds memory per task and does not affect the result.

    Texts are never truncated, and a text with fewer than ``width`` words forms a single shingle.
    Null or blank texts have no shingles and match nothing. The ``percent`` threshold is inclusive.
    Rows with a null id are dropped, and duplicate ids are deduplicated by keeping the greatest
    text. Other columns are ignored, and empty input returns no rows.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive and percent between 1 and 100.")
    spark = docs.sparkSession
    texts = deduplicate_texts_by_id(docs)
    # Limit batch size: each batch is held twice off-heap and once in Python, which processes it in chunks.
    with scratch_tables(spark) as store, session_setting(
        spark, ARROW_BATCH_BYTES_CONF, 2 * CHUNK_BYTES
    ):
        sizes = store(_compute_set_sizes(texts, width))
        sets = store(_build_token_sets(texts, sizes, width, percent, store))
        components = _find_components(sets, percent, block_docs, store)
        result = sizes.join(components, "id", "left").select(
            F.col("id").alias("doc_id"),
            F.col("size").alias("n_shingles"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
        return materialize(result, "jaccard-components")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the document with the smallest id in each ``jaccard_components`` cluster.

    All columns are preserved, as are rows with a null id or no words. For duplicate ids, one row
    with the greatest text is kept.
    """
    components = jaccard_components(docs, width, percent)
    return exclude_doc_ids(
        deduplicate_by_key(docs), components.filter("doc_id != component_id")
    )
