"""Latent semantic passage vectors from a randomised SVD of the TF-IDF matrix (Halko et al., 2011).

Texts are split into *strips* of ``STRIP_WORDS`` hashed words, and a *passage* is a sliding window
of two consecutive strips. Passages overlap by 50%, but each word is projected only once.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.arrays import sizes_to_offsets, concat_ranges, find_runs
from gridcast.llm.words import Words, split_terms, text_chunks

STRIP_WORDS = 24
NUM_TERMS = 1 << 15
# Term index used to pad a text's last strip. It has zero weight.
PADDING_INDEX = NUM_TERMS
OVERSAMPLING = 8
SLAB_TERMS = 512
# Each SVD task shuffles a full term matrix, so its input should be much larger than that.
TASK_STRIPS = 2_000_000


@dataclass(frozen=True)
class Passages:
    """Strips for a batch of texts, with each passage's two strip indices, text index and word offset."""

    strips: np.ndarray
    halves: np.ndarray
    owners: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, words: Words) -> "Passages":
        """Split whole texts into passages. Single-strip texts are padded to two; empty texts yield none."""
        strip_counts = np.where(
            words.sizes > 0, np.maximum(-(-words.sizes // STRIP_WORDS), 2), 0
        )
        strip_offsets = sizes_to_offsets(strip_counts)
        terms = np.full(strip_offsets[-1] * STRIP_WORDS, PADDING_INDEX, np.int32)
        terms[concat_ranges(strip_offsets[:-1] * STRIP_WORDS, words.sizes)] = (
            words.hashes & np.uint64(NUM_TERMS - 1)
        )
        passage_counts = np.maximum(strip_counts - 1, 0)
        first_strips = concat_ranges(strip_offsets[:-1], passage_counts)
        text_indices = np.repeat(np.arange(len(strip_counts)), passage_counts)
        starts = (first_strips - strip_offsets[text_indices]) * STRIP_WORDS
        return cls(
            terms.reshape(-1, STRIP_WORDS),
            first_strips[:, None] + [0, 1],
            text_indices,
            starts,
        )

    def project(self, term_vectors: np.ndarray) -> np.ndarray:
        """Return the sum of each passage's term vectors."""
        return _sum_rows(_sum_rows(term_vectors, self.strips), self.halves)

    def add_to_terms(
        self, passage_vectors: np.ndarray, term_totals: np.ndarray
    ) -> None:
        """Add each passage's vector to its terms' rows in place (the transpose of ``project``)."""
        strip_vectors = np.zeros(
            (len(self.strips), passage_vectors.shape[1]), passage_vectors.dtype
        )
        for half in self.halves.T:
            strip_vectors[half] += passage_vectors
        positions = np.argsort(self.strips.ravel().astype(np.uint16), kind="stable")
        positions = positions[: np.count_nonzero(self.strips != PADDING_INDEX)]
        terms = self.strips.ravel()[positions]
        strip_indices = positions // STRIP_WORDS
        starts, counts = find_runs(terms)
        # Group terms by their frequency in this batch so each group's sums can be vectorised.
        order = np.argsort(counts, kind="stable")
        for group in np.split(order, find_runs(counts[order])[0])[1:]:
            row_indices = strip_indices[
                starts[group, None] + np.arange(counts[group[0]])
            ]
            term_totals[terms[starts[group]]] += _sum_rows(strip_vectors, row_indices)


def _sum_rows(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the ``matrix`` rows selected by each row of ``indices``, in cache-sized blocks."""
    sums = np.zeros((len(indices), matrix.shape[1]), matrix.dtype)
    for row, column in product(
        range(0, len(indices), 64), range(0, indices.shape[1], 256)
    ):
        index_block = indices[row : row + 64, column : column + 256]
        sums[row : row + 64] += matrix.take(index_block.T, axis=0).sum(axis=0)
    return sums


def term_counts(texts: DataFrame) -> np.ndarray:
    """Count the strips containing each term. The ``PADDING_INDEX`` entry is the total strip count."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strip_counts = np.zeros(NUM_TERMS + 1, np.int64)
        total_strips = 0
        for chunk in text_chunks(batches):
            strips = np.sort(Passages.of(split_terms(chunk["text"])).strips)
            strip_counts += np.bincount(
                strips[np.diff(strips, prepend=-1) > 0], minlength=NUM_TERMS + 1
            )
            total_strips += len(strips)
        strip_counts[PADDING_INDEX] = total_strips
        yield pa.record_batch(
            {
                "term": np.flatnonzero(strip_counts),
                "strips": strip_counts[strip_counts > 0],
            }
        )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "term long, strips long"
    )
    counts = (
        partial_counts.groupBy("term").agg(F.sum("strips").alias("strips")).toArrow()
    )
    return np.bincount(
        counts["term"].to_numpy(), counts["strips"].to_numpy(), NUM_TERMS + 1
    )


def _gram_product(texts: DataFrame, idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Compute ``A' W A basis``, where ``A`` is the TF-IDF matrix of all passages.

    ``W`` scales each passage by its text's weight divided by the sum of its words' squared IDF, so
    short and long passages contribute equally. Each task computes a partial product for its
    partition, and the results are summed in blocks of ``SLAB_TERMS`` rows.
    """
    broadcast_basis = texts.sparkSession.sparkContext.broadcast(idf[:, None] * basis)

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_product = np.zeros_like(broadcast_basis.value)
        for chunk in text_chunks(batches, 4 << 20):
            passages = Passages.of(split_terms(chunk["text"]))
            projections = passages.project(broadcast_basis.value)
            weights = chunk["weight"].to_numpy()[passages.owners, None]
            projections *= (weights / passages.project(idf[:, None] ** 2)).astype(
                np.float32
            )
            passages.add_to_terms(projections, partial_product)
        starts = range(0, len(partial_product), SLAB_TERMS)
        blocks = [
            partial_product[start : start + SLAB_TERMS].tobytes() for start in starts
        ]
        yield pa.record_batch({"start": list(starts), "slab": blocks})

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_sum = np.float32(0)
        for batch in batches:
            block_sum += sum(
                np.frombuffer(block.as_buffer(), np.float32) for block in batch["slab"]
            )
        yield pa.record_batch(
            {"start": batch["start"][:1], "slab": [block_sum.tobytes()]}
        )

    schema = "start long, slab binary"
    blocks = (
        texts.mapInArrow(multiply_partition, schema)
        .groupBy("start")
        .applyInArrow(sum_blocks, schema)
        .toArrow()
    )
    broadcast_basis.destroy()
    flat_product = np.frombuffer(
        b"".join(blocks.sort_by("start")["slab"].to_pylist()), np.float32
    )
    return idf[:, None] * flat_product.reshape(basis.shape)


def right_singular_vectors(
    texts: DataFrame, idf: np.ndarray, rank: int, passes: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``rank`` leading right singular vectors and their singular values, up to scale.

    ``texts`` must have ``text`` and ``weight`` columns. The first pass finds the range of a random
    sketch, and each additional pass is a power iteration.
    """
    rng = np.random.default_rng(seed)
    basis = rng.standard_normal((len(idf), rank + OVERSAMPLING), np.float32)
    for _ in range(passes):
        basis = _gram_product(texts, idf, basis)
        gram = sum(
            block.T @ block.astype(np.float64) for block in np.array_split(basis, 16)
        )
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        top_indices = np.flatnonzero(eigenvalues > 1e-10 * eigenvalues[-1])[::-1]
        basis = basis @ (
            eigenvectors[:, top_indices] / np.sqrt(eigenvalues[top_indices])
        ).astype(np.float32)
    return basis[:, :rank], (eigenvalues[top_indices[:rank]] ** 0.25).astype(np.float32)


def fit_term_vectors(
    corpus: DataFrame,
    queries: DataFrame,
    rank: int = 160,
    passes: int = 1,
    seed: int = 0,
) -> np.ndarray:
    """Fit IDF-weighted latent vectors for hashed terms: ``NUM_TERMS`` by ``rank`` at any corpus size.

    IDF and SVD are computed over every passage of every text. The corpus and queries get equal
    total weight, since the much smaller query set would otherwise be underrepresented in the
    latent space. At least one text must contain a word.
    """
    counts = [term_counts(texts) for texts in (corpus, queries)]
    total_strips = sum(counts)[PADDING_INDEX]
    idf = np.log((total_strips + 1) / (sum(counts) + 0.5)).astype(np.float32)
    idf[PADDING_INDEX] = 0
    corpus, queries = (
        texts.select(
            "text",
            F.lit(1 / max(float(strip_counts[PADDING_INDEX]), 1)).alias("weight"),
        )
        for texts, strip_counts in zip((corpus, queries), counts)
    )
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    texts = corpus.union(queries).coalesce(
        max(parallelism, math.ceil(total_strips / TASK_STRIPS))
    )
    singular_vectors, singular_values = right_singular_vectors(
        texts, idf, rank, passes, seed
    )
    # Divide by the singular values, or the few common-word components would make all passages similar.
    return idf[:, None] * singular_vectors / singular_values
