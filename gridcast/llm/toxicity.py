"""Toxicity scoring with a factorization machine over hashed terms.

A linear model cannot capture interactions, such as an insult weighing more when a group is also
mentioned; the dot product of two terms' latent factors can. A text's *terms* are its words and
their four-, five- and six-byte prefixes, so a stem matches even with suffixes unseen in training.

Any term can have parameters, but nearly all stay at zero, so the model is fitted on a *working set*
that grows iteratively: Spark finds terms that correlate with the current residuals, individually or
in pairs, and the model is refitted with them. Training stops when no new terms are found, or when
they reduce the log loss by no more than the number of terms added (Akaike, 1974).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gridcast.llm.factorization import FactorizationMachine, fit_machine
from gridcast.llm.interactions import find_interacting_features
from gridcast.llm.words import Words, distinct_per_text, split_terms, text_chunks
from gridcast.llm.workspace import scratch_tables
from gridcast.ml.boosting import quantize
from gridcast.operators.skew import repartition_for_compute
from gridcast.session import run_concurrently

STEM_LENGTHS = (4, 5, 6)
THRESHOLD = 0.3
CHUNK_ROWS = 2048
# Maximum single terms added per iteration, and the block size for the pairwise interaction search.
TERMS_PER_TURN = 1024
PAIR_BLOCK_ROWS = 2048
# G-test critical value for p of about 1e-6. Single terms must exceed it after the first iteration.
SIGNIFICANCE_THRESHOLD = 24

_TERM_SUM_SCHEMA = pa.schema(
    {
        "term": pa.int64(),
        **dict.fromkeys(("texts", "weight", "toxic", "expected"), pa.float64()),
    }
)


def _term_families(words: Words) -> Iterator[np.ndarray]:
    yield words.hashes
    yield from map(words.stems, STEM_LENGTHS)


def _term_presence_matrix(texts: pa.Array, terms: np.ndarray) -> np.ndarray:
    """Build a boolean document-term matrix."""
    words = split_terms(texts)
    term_index = pd.Index(terms)
    presence = np.zeros((len(texts), len(terms)), bool)
    text_indices = words.owners
    for family in _term_families(words):
        columns = term_index.get_indexer(family)
        matched = np.flatnonzero(columns >= 0)
        presence[text_indices[matched], columns[matched]] = True
    return presence


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of term hashes and the factorization machine fitted on it."""

    terms: np.ndarray
    machine: FactorizationMachine

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Score a batch of texts locally, within a task."""
        scores = [
            self.machine.probabilities(
                _term_presence_matrix(chunk["text"], self.terms).astype(float)
            )
            for chunk in text_chunks(
                [pa.record_batch({"text": texts})], max_rows=CHUNK_ROWS
            )
        ]
        return np.concatenate([[], *scores])

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. Null is scored as an empty string."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(texts))

        return toxicity(text)


def _training_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Sample up to ``max_rows`` ids, deduplicate by text and label, and add each text's MinHash."""

    @F.arrow_udf("long")
    def min_shingle_hash(texts: pa.Array) -> pa.Array:
        min_hashes = []
        for chunk in text_chunks([pa.record_batch({"text": texts})]):
            hashes, offsets = split_terms(chunk["text"]).shingles(5)
            min_hashes += [
                group.min(initial=2**64 - 1)
                for group in np.split(hashes, offsets[1:-1])
            ]
        return pa.array(np.array(min_hashes, np.uint64).view(np.int64))

    valid_labels = labels.where(F.col("toxic").cast("int").isin(0, 1))
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
        .limit(max_rows)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    hashed = labelled_docs.select(
        "text", "toxic", F.xxhash64("text", "toxic").alias("row")
    )
    deduplicated = repartition_for_compute(hashed, ["row"]).dropDuplicates(["row"])
    return deduplicated.withColumn("likeness", min_shingle_hash("text"))


def _downweight_near_duplicates(sample: DataFrame) -> DataFrame:
    """Split a ``weight`` of 1 among likely near-duplicates: rows with the same MinHash and label.

    Otherwise a large group of near-duplicates would make each of its words look significant.
    """
    weight = 1 / F.count("*").over(Window.partitionBy("likeness", "toxic"))
    return sample.join(F.broadcast(sample.select("row", weight.alias("weight"))), "row")


def _distinct_terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    words = split_terms(texts)
    return (
        distinct_per_text(family, words.offsets) for family in _term_families(words)
    )


def _score_single_terms(sample: DataFrame, model: ToxicityModel) -> DataFrame:
    """Run a G-test of labels against predictions for each new ``term`` in at least two texts."""

    def sum_by_term(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, 8 << 20):
            weight = chunk["weight"].to_numpy()
            stats = {
                "texts": np.ones(len(chunk)),
                "weight": weight,
                "toxic": weight * chunk["toxic"].to_numpy(),
                "expected": weight * model.probabilities(chunk["text"]),
            }
            for terms, text_indices in _distinct_terms(chunk["text"]):
                codes, unique_terms = pd.factorize(terms)
                sums = [
                    np.bincount(codes, quantize(stat)[text_indices])
                    for stat in stats.values()
                ]
                term_sums = pa.record_batch(
                    [unique_terms.view(np.int64), *sums], ["term", *stats]
                )
                yield term_sums.filter(~np.isin(unique_terms, model.terms))

    def deviance(observed: Column, expected: Column) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(observed / (expected + 1e-6))
        ).otherwise(0)

    weight, toxic, expected = map(F.col, ("weight", "toxic", "expected"))
    return (
        sample.mapInArrow(sum_by_term, from_arrow_schema(_TERM_SUM_SCHEMA))
        .groupBy("term")
        .agg(*[F.sum(name).alias(name) for name in _TERM_SUM_SCHEMA.names[1:]])
        .where("texts > 1")
        .withColumn(
            "evidence",
            deviance(toxic, expected) + deviance(weight - toxic, weight - expected),
        )
    )


def _find_interacting_terms(
    sample: DataFrame, model: ToxicityModel, num_rows: int
) -> DataFrame:
    """Find each ``term`` in a pair that correlates with the residuals in any block of rows."""

    def search_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("row")
        texts = block["text"].combine_chunks()
        terms, text_indices = map(np.concatenate, zip(*_distinct_terms(texts)))
        residuals = model.probabilities(texts) - block["toxic"].to_numpy()
        codes, unique_terms = pd.factorize(terms)
        selected = find_interacting_features(
            text_indices, codes, residuals * block["weight"].to_numpy()
        )
        return pa.table({"term": unique_terms[selected].view(np.int64)})

    blocks = sample.withColumn(
        "block", F.pmod("row", F.lit(-(-num_rows // PAIR_BLOCK_ROWS)))
    )
    return (
        repartition_for_compute(blocks, ["block"])
        .groupBy("block")
        .applyInArrow(search_block, "term long")
    )


def _expand_vocabulary(
    sample: DataFrame, model: ToxicityModel, num_rows: int
) -> np.ndarray:
    """Return the model's terms plus new terms that correlate with its residuals."""
    min_evidence = SIGNIFICANCE_THRESHOLD if len(model.terms) else 0
    single_terms = _score_single_terms(sample, model).where(
        F.col("evidence") > min_evidence
    )
    single_terms = (
        single_terms.orderBy(F.desc("evidence"), "term")
        .limit(TERMS_PER_TURN)
        .select("term")
    )
    actions = (
        single_terms.collect,
        _find_interacting_terms(sample, model, num_rows).collect,
    )
    selected = [
        term
        for terms in run_concurrently(sample.sparkSession, *actions)
        for (term,) in terms
    ]
    return np.union1d(model.terms, np.array(selected, np.int64).view(np.uint64))


def _refit(
    sample: DataFrame, terms: np.ndarray, rank: int, seed: int
) -> tuple[ToxicityModel, float]:
    """Return a model fitted on ``terms`` and its total log loss. Neither depends on partitioning."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, max_rows=CHUNK_ROWS):
            bits = np.packbits(_term_presence_matrix(chunk["text"], terms), axis=1)
            packed = pa.array([row.tobytes() for row in bits], pa.binary())
            yield chunk.select(["row", "toxic", "weight"]).append_column("bits", packed)

    rows = sample.mapInArrow(encode, "row long, toxic int, weight double, bits binary")
    rows = rows.toArrow().sort_by("row")
    bits = np.frombuffer(b"".join(rows["bits"].to_pylist()), np.uint8)
    presence = np.unpackbits(bits.reshape(len(rows), -1), 1, count=len(terms))
    labels = rows["toxic"].to_numpy().astype(np.float32)
    weights = rows["weight"].to_numpy()
    machine = fit_machine(presence, labels, weights, rank, seed)
    chunks = np.array_split(presence, len(presence) // CHUNK_ROWS + 1)
    scores = np.concatenate(
        [machine.probabilities(chunk.astype(float)) for chunk in chunks]
    )
    return ToxicityModel(terms, machine), -weights @ np.log1p(
        1e-12 - np.abs(labels - scores)
    )


def _constant_model(log_odds: float) -> ToxicityModel:
    machine = FactorizationMachine(np.array([log_odds]), np.zeros(0), np.zeros((0, 0)))
    return ToxicityModel(np.zeros(0, np.uint64), machine)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 30_000,
    rank: int = 8,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a toxicity model using ``labels``, which has columns ``doc_id`` and ``toxic`` (0 or 1).

    The model is fitted on a hash-based sample of at most ``max_rows`` labelled documents. Spark
    reads their full texts and scores every term; features are collected to the driver as just one
    bit per row and working-set term. Scores depend only on the text.

    Null ids and labels are ignored, an id with both labels counts as toxic, and duplicate texts
    count once. If there are no labelled documents, the model scores every text 0.
    """
    with scratch_tables(docs.sparkSession) as store:
        sample = _downweight_near_duplicates(
            store(_training_sample(docs, labels, max_rows, seed))
        )
        class_totals = [
            F.round(F.sum(F.expr(f"weight * int(toxic = {n})")), 6) for n in (0, 1)
        ]
        num_rows, clean_weight, toxic_weight = sample.agg(
            F.count("*"), *class_totals
        ).first()
        if not num_rows:
            return _constant_model(-np.inf)
        model, loss = (
            _constant_model(np.log((toxic_weight + 0.5) / (clean_weight + 0.5))),
            np.inf,
        )
        while len(terms := _expand_vocabulary(sample, model, num_rows)) > len(
            model.terms
        ):
            loss_threshold = loss - (len(terms) - len(model.terms))
            model, loss = _refit(sample, terms, rank, seed)
            if loss >= loss_threshold:
                break
        return model


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score below ``threshold``, preserving all columns. Requires no shuffle."""
    return docs.where(model.score(docs["text"]) < threshold)
