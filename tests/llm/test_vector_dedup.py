"""Tests that compare list decoding and cosine similarity links with brute-force results."""

from itertools import product

import numpy as np
import pytest

from gridcast.llm import product_code, vector_dedup
from gridcast.llm.vector_dedup import cosine_components
from tests.helpers import values
from tests.llm.corpus import label_connected_components, with_colliding_columns

RESULT_COLUMNS = "vec_id n_links component_id kept"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def embeddings(spark, rows):
    return with_colliding_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    )


def test_list_decoding_matches_brute_force():
    rng = np.random.default_rng(0)
    codebooks = l2_normalize(rng.normal(size=(3, 9, 4))) / np.sqrt(3)
    code = product_code.ProductCode(
        np.eye(12), codebooks, threshold=0.62, least_filters=5
    )
    unit_vectors = l2_normalize(rng.normal(size=(200, 12)))
    dot_products = (
        unit_vectors
        @ np.array([np.concatenate(codewords) for codewords in product(*codebooks)]).T
    )
    assert 20 < ((dot_products >= 0.62).sum(axis=1) < 5).sum() < 180
    expected_mask = (dot_products >= 0.62) | (
        dot_products >= np.sort(dot_products)[:, [-5]]
    )
    assert sorted(zip(*code.decode(unit_vectors))) == sorted(
        zip(*np.nonzero(expected_mask))
    )


@pytest.mark.parametrize("vectors", [1000, 10**7])
def test_designed_code_has_high_recall_and_separates_orthogonal_vectors(vectors):
    code = product_code.design_code(64, vectors, 0.93, 0.98, seed=0)
    assert product_code.estimate_pair_recall(code, 0.93, seed=5) > 0.96
    assert product_code.estimate_pair_recall(code, 0.0, seed=5) < 0.01


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    rng = np.random.default_rng(1)
    anchors = l2_normalize(rng.normal(size=(1200, 64)))
    neighbors = np.r_[
        make_vectors_at_cosine(anchors[:600], 0.9301, rng),
        make_vectors_at_cosine(anchors[600:], 0.9299, rng),
    ]
    rows = [
        (n, vector, 0) for n, vector in enumerate(np.r_[anchors, neighbors].tolist())
    ]
    link_counts = np.array(
        [
            n
            for _, n in values(
                cosine_components(embeddings(spark, rows)), "vec_id n_links"
            )
        ]
    )
    assert link_counts.max() == 1 and (link_counts[:1200] == link_counts[1200:]).all()
    assert link_counts[:600].mean() > 0.95 and not link_counts[600:1200].any()


def test_links_and_components_match_brute_force_when_dense_cluster_spans_blocks(spark):
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.normal(size=(300, 32)))
    dense_cluster = make_vectors_at_cosine(
        np.tile(base_vectors[0], (200, 1)), np.linspace(0.975, 0.999, 200)[:, None], rng
    )
    arc = [
        np.cos(0.22 * n) * np.eye(32)[0] + np.sin(0.22 * n) * np.eye(32)[1]
        for n in range(12)
    ]
    vectors = rng.permutation(
        np.r_[
            base_vectors,
            dense_cluster,
            3 * dense_cluster[:20],
            dense_cluster[:9],
            np.tile(base_vectors[1], (30, 1)),
            arc,
        ]
    )
    labels = (np.arange(len(vectors)) % 10 == 0).astype(int)
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    component_ids = label_connected_components(
        range(len(vectors)), zip(*np.nonzero(np.triu(adjacency, 1)))
    )
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    components_df = cosine_components(embeddings(spark, rows), block_vectors=40)
    assert values(components_df, RESULT_COLUMNS) == [
        (n, adjacency[n].sum() - 1, c, n == c) for n, c in component_ids.items()
    ]


def test_counts_tight_cluster_links_without_pairwise_comparison(spark, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("No tile is needed.")

    monkeypatch.setattr(vector_dedup, "_verify_tile", fail_if_called)
    cluster = make_vectors_at_cosine(
        np.tile(np.eye(32)[0], (500, 1)), 0.999, np.random.default_rng(3)
    )
    rows = [(n, vector, 0) for n, vector in enumerate(cluster.tolist())]
    components_df = cosine_components(embeddings(spark, rows), block_vectors=20)
    assert values(components_df, RESULT_COLUMNS) == [
        (n, 499, 0, n == 0) for n in range(500)
    ]


def test_invalid_or_incomparable_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [
        (n, vector, 1) for n, vector in enumerate(invalid_vectors + invalid_vectors)
    ]
    rows += [
        (12, [1.0, 0.0], None),
        (13, [1.0, 0.0], None),
        (14, [1.0, 0.0, 0.0], 1),
        (15, [1.0, 0.0], 2),
    ]
    rows += [
        (16, [1e300, 0.0], 1),
        (17, [1e-300, 0.0], 1),
        (17, [1e-300, 0.0], 1),
        (None, [1.0, 0.0], 1),
    ]
    singletons = [(n, 0, n, True) for n in range(16)]
    components_df = cosine_components(embeddings(spark, rows))
    assert values(components_df, RESULT_COLUMNS) == [
        *singletons,
        (16, 1, 16, True),
        (17, 1, 16, False),
    ]
