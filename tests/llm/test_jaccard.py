"""Test the prefix-filtered Jaccard similarity join against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridcast.llm import jaccard, queries, queries_sql
from tests.helpers import assert_same_rows, run_sql, values
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    label_connected_components,
    generate_text,
    words,
)


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width, 0) + 1)
    } - {()}


def similar(left, right, percent):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def cluster_by_brute_force(rows, width, percent):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if similar(shingle_sets[a], shingle_sets[b], percent)
    ]
    return sorted(
        (n, len(shingle_sets[n]), label)
        for n, label in label_connected_components(shingle_sets, edges).items()
    )


def make_edge_case_texts():
    """Build (doc_id, text) rows that exercise near-duplicate clustering.

    Includes clusters near the threshold, a chain of incremental edits, near duplicates
    of one document (a third of all rows), and edge-case strings.
    """
    doc_tokens = [
        apply_random_edits(words(60, group), seed % 4, 100 * group + seed)
        for group in range(8)
        for seed in range(12)
    ]
    chain_tokens = words(150, 50)
    for step in range(25):
        doc_tokens.append(
            chain_tokens := apply_random_edits(chain_tokens, 3, 1000 + step)
        )
    doc_tokens += [
        apply_random_edits(words(90, 51), 1 + seed % 3, 2000 + seed)
        for seed in range(110)
    ]
    doc_tokens += [words(40, 52) + words(seed % 14, 3000 + seed) for seed in range(40)]
    doc_tokens += [words(4 + seed % 9, 4000 + seed, vocabulary=2) for seed in range(50)]
    doc_tokens += [words(30_000, 53), apply_random_edits(words(30_000, 53), 300, 5000)]
    texts = [" ".join(tokens) for tokens in doc_tokens]
    texts += [
        None,
        None,
        "",
        " \n\t",
        "One two",
        "one\x0bTWO\r",
        "É",
        "é",
        "a b",
        "a b",
    ]
    return list(zip(random.Random(0).sample(range(-200, 2**40), len(texts)), texts))


@pytest.mark.parametrize(("width", "percent", "block_docs"), [(5, 75, 4), (3, 50, 128)])
def test_clusters_match_brute_force(spark, width, percent, block_docs):
    rows = make_edge_case_texts()
    components_df = jaccard.jaccard_components(
        documents(spark, rows), width, percent, block_docs
    )
    assert values(
        components_df, "doc_id n_shingles component_id"
    ) == cluster_by_brute_force(rows, width, percent)


def test_tile_count_scales_linearly_with_cluster_size(spark, monkeypatch):
    tile_count = spark.sparkContext.accumulator(0)
    link_tile = jaccard._link_tile

    def link_tile_spy(percent, token_sets):
        tile_count.add(1)
        return link_tile(percent, token_sets)

    monkeypatch.setattr(jaccard, "_link_tile", link_tile_spy)
    near_duplicates = [
        (n, f"{generate_text(100, 1)} {generate_text(3, 100 + n)}") for n in range(1000)
    ]
    templated = [
        (n, f"{generate_text(100, 2)} {generate_text(22, 100 + n)}")
        for n in range(1000, 2000)
    ]
    components_df = jaccard.jaccard_components(
        documents(spark, near_duplicates + templated), block_docs=10
    )
    assert values(components_df, "doc_id component_id") == [
        (n, n * (n >= 1000)) for n in range(2000)
    ]
    assert tile_count.value <= 100


def make_tile(token_sets, percent):
    sizes = np.array([len(tokens) for tokens in token_sets])
    prefix_lengths = sizes - (sizes * percent + 99) // 100 + 1
    table = pa.table(
        {
            "size": sizes,
            "prefix": prefix_lengths,
            "tokens": [sorted(tokens) for tokens in token_sets],
        }
    )
    return jaccard.Tile(table, percent)


@settings(deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=2, max_size=9),
    st.integers(1, 100),
)
def test_candidate_filters_have_no_false_negatives(token_sets, percent):
    tile = make_tile(token_sets, percent)
    matches = tile.verified(0, tile.candidates(0, np.arange(len(token_sets)) > 0))
    assert matches.tolist() == [
        n
        for n in range(1, len(token_sets))
        if similar(token_sets[0], token_sets[n], percent)
    ]


def test_each_filter_prunes_a_candidate_before_verification():
    probe = set(range(10, 30))
    length_mismatch = set(range(10, 40))
    prefix_mismatch = set(range(16, 36))
    position_mismatch = {1, 2, 3, 4, *range(14, 30)}
    suffix_mismatch = {10, *range(100, 119)}
    tile = make_tile(
        [
            probe,
            length_mismatch,
            prefix_mismatch,
            position_mismatch,
            suffix_mismatch,
            probe - {12},
        ],
        75,
    )
    assert tile.candidates(0, np.arange(6) > 0).tolist() == [5]


def test_keeps_one_document_per_cluster_with_inclusive_threshold(spark):
    rows = [
        (3, "a b c d e f g"),
        (4, "a b c d e f g h"),
        (5, "b c d e f g h i"),
        (6, None),
        (7, None),
    ]
    rows += [
        (8, generate_text(9, 1)),
        (8, generate_text(9, 1)),
        (9, "a"),
        (9, "b"),
        (None, "a b c d e f g"),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id text") == [
        rows[n] for n in (0, 2, 3, 4, 5, 8, 9)
    ]


def test_near_duplicates_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, queries_sql.NEAR_DUPLICATES)
    assert_same_rows(queries.near_duplicates(spark, sample_dir), expected)
