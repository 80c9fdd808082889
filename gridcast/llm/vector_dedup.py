"""Find near-duplicate embeddings: list-decode to spherical-cap filters, join on them, and verify."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.arrays import from_list_array, mix64
from gridcast.llm.components import connected_components, merge_labels
from gridcast.llm.grouping import deduplicate_by_key, with_group_aggregates
from gridcast.llm.product_code import ProductCode, design_code
from gridcast.llm.tiles import (
    block_lists,
    compare_in_tiles,
    assign_blocks,
    exclude_most_common,
)
from gridcast.llm.workspace import Store, materialize, scratch_tables
from gridcast.operators.skew import lookup_join, repartition_for_compute

DECODE_ROWS = 1024


def _normalize_embeddings(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return embeddings as L2-normalized float64 rows, zero-padding shorter vectors."""
    values, offsets = from_list_array(embeddings)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Keep valid vectors, with the minimum id (``first``) and count (``copies``) of exact duplicates.

    Vectors are compared only within the same ``space``, a hash of the label and dimension.
    """
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    digests = {
        f"digest_{n}": F.xxhash64(F.lit(n), "label", "embedding") for n in range(2)
    }
    hashed = vectors.filter(
        F.col("label").isNotNull() & is_finite & is_nonzero
    ).withColumns(digests)
    aggregates = {"first": (F.min, "id"), "copies": (F.sum, F.lit(1))}
    with_counts = with_group_aggregates(hashed, list(digests), "id", **aggregates)
    space = F.xxhash64("label", F.size("embedding")).alias("space")
    return with_counts.select("id", "first", "copies", space, "embedding")


def _build_filter_postings(vectors: DataFrame, code: ProductCode) -> DataFrame:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), DECODE_ROWS):
                chunk = batch.slice(start, DECODE_ROWS)
                rows, filters = code.decode(_normalize_embeddings(chunk["embedding"]))
                keys = mix64(filters).view(np.int64) ^ chunk["space"].to_numpy()[rows]
                yield pa.record_batch({"id": chunk["id"].to_numpy()[rows], "key": keys})

    return repartition_for_compute(vectors, ["id"]).mapInArrow(
        decode, "id long, key long"
    )


def _verify_tile(cosine: float, tile: pa.Table) -> pa.Table:
    """Return each linked vector's link count and component label (``other``) within a tile."""
    ids, sides, spaces, copies = (
        tile[n].to_numpy() for n in ("id", "side", "space", "copies")
    )
    normalized = _normalize_embeddings(tile["embedding"])
    left = np.flatnonzero(sides <= 0)
    right = np.flatnonzero(sides >= 0)
    adjacency = (normalized[left] @ normalized[right].T >= cosine) & (
        spaces[left, None] == spaces[right]
    )
    if sides[0] == 0:
        adjacency = np.triu(adjacency, 1)
    link_counts = np.zeros(len(tile), np.int64)
    labels = ids.copy()
    link_counts[left] += adjacency @ copies[right]
    link_counts[right] += copies[left] @ adjacency
    for row in np.flatnonzero(adjacency.any(axis=1)):
        merge_labels(labels, np.append(right[adjacency[row]], left[row]))
    return pa.table({"id": ids, "other": labels, "links": link_counts}).filter(
        link_counts > 0
    )


def _dot(first: Column | str, second: Column | str) -> Column:
    products = F.zip_with(first, second, lambda a, b: a.cast("double") * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)


def _link_core_vectors(
    large_group_vectors: DataFrame, cosine: float, store: Store
) -> DataFrame:
    """Count links among vectors within half the threshold angle of their group's centroid.

    By the triangle inequality these form a clique, so no pairwise comparison is needed.
    """
    coordinates = large_group_vectors.select("hub", F.posexplode("embedding")).groupBy(
        "hub", "pos"
    )
    means = coordinates.agg(F.avg("col").alias("mean")).groupBy("hub")
    centroid = F.sort_array(F.collect_list(F.struct("pos", "mean")))["mean"]
    with_centroid = large_group_vectors.join(
        store(means.agg(centroid.alias("centre"))), "hub"
    )
    norm_product = F.sqrt(_dot("embedding", "embedding") * _dot("centre", "centre"))
    similarity = F.try_divide(_dot("embedding", "centre"), norm_product)
    cores = with_centroid.filter(
        similarity.between(math.sqrt((1 + cosine) / 2) + 1e-9, 2)
    )
    cores = store(cores.select("id", "hub", "copies"))
    with_counts = with_group_aggregates(
        cores, ["hub"], "id", other=(F.min, "id"), total=(F.sum, "copies")
    )
    return with_counts.select(
        "id", "other", (F.col("total") - F.col("copies")).alias("links")
    )


def _link_similar_vectors(
    vectors: DataFrame,
    code: ProductCode,
    cosine: float,
    block_vectors: int,
    store: Store,
) -> DataFrame:
    """Return rows of ``id``, a partial ``links`` count, and an ``other`` id in the same component.

    Vectors are grouped by hub: the smallest id with which they share a filter.
    """
    postings = store(_build_filter_postings(vectors, code))
    by_filter = with_group_aggregates(
        postings, ["key"], "id", hub=(F.min, "id"), last=(F.max, "id")
    )
    shared_postings = store(by_filter.filter("hub < last").drop("last"))
    members = store(shared_postings.groupBy("id").agg(F.min("hub").alias("hub")))
    large_groups = members.groupBy("hub").count().filter(F.col("count") > block_vectors)
    large_group_vectors = store(
        lookup_join(members, large_groups, ["hub"], "left_semi").join(vectors, "id")
    )
    cores = store(_link_core_vectors(large_group_vectors, cosine, store))

    members = members.join(
        cores.select("id", F.col("other").alias("core")), "id", "left"
    )
    blocks = assign_blocks(
        members, F.coalesce(F.bitwise_not("core"), "hub"), F.lit(1), block_vectors
    )
    posting_lists = store(
        block_lists(shared_postings, blocks, F.max("core").alias("core"))
    )
    hosts = exclude_most_common(posting_lists, "core")
    not_same_core = "coalesce(guest.core != host.core, true)"
    verify = partial(_verify_tile, cosine)
    schema = "id long, other long, links long"
    return cores.union(
        store(
            compare_in_tiles(
                posting_lists, hosts, vectors, verify, schema, not_same_core
            )
        )
    )


def cosine_components(
    embeddings: DataFrame,
    cosine: float = 0.93,
    recall: float = 0.98,
    block_vectors: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Cluster embeddings by linking same-label pairs with cosine similarity of at least ``cosine``.

    Expects columns ``vec_id``, ``embedding`` and ``label``. Returns ``vec_id``, ``n_links``,
    ``component_id`` (the smallest id in the connected component) and ``kept`` (whether the row has
    that id). Every link is verified in double precision. A pair exactly at the threshold is found
    with probability ``recall``, closer pairs with higher probability, and exact duplicates always.
    Links are counted in tiles of two blocks of about ``block_vectors``, never materialized as rows.

    A vector has no links if it or its label is null, if it is empty or zero, or if it contains a
    null or non-finite value. Vectors of different dimensions are never linked. Rows with a null id
    are dropped, ids are deduplicated, other columns are ignored, and empty input returns no rows.
    """
    if not (0.5 <= cosine <= 1 and 0 < recall < 1):
        raise ValueError("cosine must be from 0.5 to 1, and recall between 0 and 1.")
    projected = embeddings.select(
        F.col("vec_id").cast("long").alias("id"), "embedding", "label"
    )
    vectors = deduplicate_by_key(
        projected.filter("id IS NOT NULL"), "id", ["label", "embedding"]
    )
    with scratch_tables(embeddings.sparkSession) as store:
        valid_vectors = store(_prepare_vectors(vectors))
        distinct_vectors = valid_vectors.filter("id = first").drop("first")
        space_sizes = distinct_vectors.groupBy(
            "space", F.size("embedding").alias("length")
        ).count()
        max_dimension, max_space_size = space_sizes.agg(
            F.max("length"), F.max("count")
        ).first()
        code = design_code(
            max_dimension or 0, max_space_size or 0, cosine, recall, seed
        )
        links = _link_similar_vectors(
            distinct_vectors, code, cosine, block_vectors, store
        )

        components = links.groupBy("id").agg(F.sum("links").alias("links"))
        components = components.join(connected_components(links, store), "id", "left")
        linked = valid_vectors.join(
            store(components.withColumnRenamed("id", "first")), "first", "left"
        )
        n_links = F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce(
            "links", F.lit(0)
        )
        component_id = F.coalesce("component_id", "first", "id")
        result = (
            vectors.select("id")
            .join(linked, "id", "left")
            .select(
                F.col("id").alias("vec_id"),
                n_links.alias("n_links"),
                component_id.alias("component_id"),
                (component_id == F.col("id")).alias("kept"),
            )
        )
        return materialize(result, "cosine-components")
