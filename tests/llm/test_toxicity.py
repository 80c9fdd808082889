"""Tests for the toxicity model on synthetic text, with nonsense words as insults and groups."""

import random
from dataclasses import astuple
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridcast.llm import queries, toxicity
from gridcast.llm.factorization import FactorizationMachine
from gridcast.llm.toxicity import drop_toxic, fit_toxicity
from gridcast.llm.words import split_terms
from tests.helpers import assert_same_rows, append_table_file, sample, values
from tests.llm.corpus import documents, generate_text, words


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def test_factorization_machine_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        *(rng.normal(0, 0.5, shape) for shape in (1, 6, (6, 3)))
    )
    features = rng.integers(2, size=(20, 6)).astype(float)
    labels = rng.integers(2, size=20)

    def compute_loss(bias, weights, factors):
        interactions = [
            sum(
                factors[a] @ factors[b] for a, b in combinations(np.flatnonzero(row), 2)
            )
            for row in features
        ]
        logits = bias + features @ weights + interactions
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    steps = [1e-6 * rng.normal(size=param.shape) for param in astuple(model)]
    loss_plus, loss_minus = (
        compute_loss(*(p + sign * s for p, s in zip(astuple(model), steps)))
        for sign in (1, -1)
    )
    expected = sum(
        (g * s).sum() for g, s in zip(model.gradients(features, labels), steps)
    )
    assert (loss_plus - loss_minus) / 2 == pytest.approx(expected, rel=1e-5)


@pytest.mark.parametrize(("vocabulary", "common"), [(60, 0), (5000, 130)])
def test_learns_pairwise_interactions_that_linear_model_cannot(
    spark, vocabulary, common
):
    """Each insult is toxic with only one of two groups, so no single word predicts the label."""
    rng, rows, labels = random.Random(0), [], []
    for doc_id in range(1600):
        insult, group = rng.randrange(2), rng.randrange(2)
        tokens = [
            *words(12, doc_id, vocabulary),
            *(f"c{n}" for n in rng.sample(range(160), common)),
        ]
        tokens += [["blorp", "snarg"][insult], ["zintons", "quelves"][group]]
        rows.append((doc_id, " ".join(rng.sample(tokens, len(tokens)))))
        labels.append((doc_id, int(insult == group)))
    docs_df = documents(spark, rows)
    train_labels_df = make_labels_df(spark, labels[:1200])

    def compute_accuracy(rank):
        scored_df = docs_df.withColumn(
            "score",
            fit_toxicity(docs_df, train_labels_df, rank=rank).score(docs_df["text"]),
        )
        scores = values(scored_df, "doc_id score")[1200:]
        return np.mean([(score > 0.5) == labels[doc_id][1] for doc_id, score in scores])

    assert compute_accuracy(8) > 0.98 and compute_accuracy(0) < 0.8


def test_learns_large_lexicon_incrementally_and_scores_match_reference(
    spark, monkeypatch
):
    monkeypatch.setattr(toxicity, "TERMS_PER_TURN", 16)
    rows = [
        (n, f"{generate_text(6, n)} {'xy'[n % 4 == 0]}{n // 4 % 30}")
        for n in range(2400)
    ]
    docs_df = documents(spark, rows)
    model = fit_toxicity(
        docs_df, make_labels_df(spark, [(n, int(n % 4 == 0)) for n, _ in rows])
    )
    _, scores = zip(
        *values(
            docs_df.withColumn("score", model.score(docs_df["text"])), "doc_id score"
        )
    )
    assert [score > 0.5 for score in scores] == [n % 4 == 0 for n, _ in rows]

    bias, weights, factors = astuple(model.machine)
    for (_, text), score in zip(rows[:40], scores):
        doc_terms = split_terms(pa.array([text]))
        term_indices = np.flatnonzero(
            np.isin(model.terms, [doc_terms.hashes, *map(doc_terms.stems, (4, 5, 6))])
        )
        interactions = sum(
            factors[a] @ factors[b] for a, b in combinations(term_indices, 2)
        )
        logit = bias[0] + sum(weights[term_indices]) + interactions
        assert score == pytest.approx(1 / (1 + np.exp(-logit)))


def test_handles_edge_case_rows_without_truncating_long_text(spark):
    rows = [
        (n, generate_text(20, n) + f" Blorpish{n}!" * (n % 4 == 0)) for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
        (500, 0),
    ]
    edge_case_rows = [
        (500, None),
        (501, ""),
        (502, "x " * 300_000),
        (503, "x " * 300_000 + "BLORPISHLY"),
        (None, ""),
    ]
    docs_df = documents(spark, [*rows, rows[1], *edge_case_rows])
    filtered_df = drop_toxic(
        docs_df, fit_toxicity(docs_df, make_labels_df(spark, labels), max_rows=300)
    )
    assert filtered_df.columns == docs_df.columns
    non_toxic_ids = sorted([1, *[n for n in range(400) if n % 4]])
    assert [n for (n,) in values(filtered_df, "doc_id")] == [
        *non_toxic_ids,
        500,
        501,
        502,
        None,
    ]


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_drops_nothing_without_toxic_labels(spark, labels):
    docs_df = documents(spark, [(1, "some text"), (2, None)])
    assert (
        drop_toxic(
            docs_df, fit_toxicity(docs_df, make_labels_df(spark, labels))
        ).count()
        == 2
    )


def test_classifies_held_out_documents_accurately(spark, large_dir):
    labels_df = queries.read_corpus_table(spark, large_dir, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, large_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] > 0.85 and positive_rate_by_label[0] < 0.01


def test_scores_are_independent_of_held_out_labels_and_row_order(
    spark, tiny_dir, tmp_path
):
    labels_df = queries.read_corpus_table(spark, tiny_dir, "labels")
    flipped_label = F.when(
        queries.is_held_out(labels_df["doc_id"]), 1 - labels_df["toxic"]
    ).otherwise(labels_df["toxic"])
    append_table_file(
        tmp_path, "labels", labels_df.withColumn("toxic", flipped_label).toArrow()
    )
    docs = sample(tiny_dir, "documents")
    for chunk in (docs[120:], docs[:120]):
        append_table_file(tmp_path, "documents", chunk)
    assert_same_rows(
        *(queries.toxicity_scores(spark, data_dir) for data_dir in (tmp_path, tiny_dir))
    )
