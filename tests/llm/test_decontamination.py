"""Test latent retrieval against exact linear algebra and brute force, using synthetic items."""

import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridcast.llm import latent_space
from gridcast.llm.decontamination import (
    common_subsequence_length,
    drop_contaminated,
    find_contamination,
)
from gridcast.llm.words import split_terms
from tests.helpers import sample, values
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    generate_text,
    with_colliding_columns,
    words,
)

SYMBOLS = st.lists(st.integers(0, 3), max_size=25)


@settings(deadline=None, database=None)
@given(SYMBOLS, SYMBOLS)
def test_bit_parallel_lcs_matches_recursive_reference(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        return max(
            lcs_length(i + 1, j),
            lcs_length(i, j + 1),
            lcs_length(i + 1, j + 1) + (left[i] == right[j]),
        )

    assert common_subsequence_length(left, right) == lcs_length(0, 0)


def test_distributed_svd_matches_exact_leading_subspace(spark):
    rng = np.random.default_rng(0)
    doc_tokens = rng.integers(10, size=(300, 60)) + 10 * rng.integers(6, size=(300, 1))
    texts = [" ".join(map(str, tokens)) for tokens in doc_tokens]
    weights = rng.uniform(1, 2, 300)
    terms = (
        (split_terms(pa.array(texts)).hashes % latent_space.NUM_TERMS)
        .astype(int)
        .reshape(300, 60)
    )
    vocab = np.unique(terms)
    idf = rng.uniform(1, 2, latent_space.NUM_TERMS + 1).astype(np.float32)
    idf[latent_space.PADDING_INDEX] = 0
    counts = [
        (terms[:, start : start + 48, None] == vocab).sum(axis=1) for start in (0, 24)
    ]
    scales = np.sqrt(weights / (np.array(counts) @ idf[vocab] ** 2))
    expected = np.linalg.svd(np.vstack(counts * scales[..., None]) * idf[vocab])[2][:6]
    df = spark.createDataFrame(
        pa.table({"text": texts, "weight": weights})
    ).repartition(3)
    actual = latent_space.right_singular_vectors(df, idf, rank=6, passes=2, seed=0)[0][
        vocab
    ]
    assert np.linalg.svd(expected @ actual)[1] == pytest.approx(np.ones(6), abs=1e-3)


def test_distinguishes_copies_paraphrases_and_answers_from_word_overlap(spark):
    items = {item_id: words(40, item_id) for item_id in range(6)} | {
        6: words(400, 6),
        7: words(4, 7),
    }

    def paraphrase(item_id, edits_per_five):
        return " ".join(
            f"other{pos}" if pos % 5 < edits_per_five else word
            for pos, word in enumerate(items[item_id])
        )

    texts = {
        10: f"{generate_text(100, 10)} {', '.join(items[0]).upper()}! {generate_text(77, 11)}",
        11: f"{generate_text(60_000, 12)} {paraphrase(1, 1)}",
        12: f"{paraphrase(2, 2)} so it is forty two",
        13: f"{paraphrase(2, 2)} so it is forty three",
        14: " ".join(reversed(items[3])),
        15: f"{generate_text(30, 13)} {' '.join(items[4][:12])}",
        16: f"{generate_text(500, 14)} {paraphrase(6, 1)}",
        17: " ".join(items[7]),
        18: None,
        19: "",
        **{n: generate_text(200, n) for n in range(100, 200)},
    }
    item_rows = [
        (n, " ".join(tokens), "Forty-two" if n == 2 else None)
        for n, tokens in items.items()
    ]
    item_rows += [item_rows[0], (8, None, None), (9, "?!", "")]
    benchmark_df = with_colliding_columns(
        spark.createDataFrame(item_rows, "item_id long, text string, answer string")
    )
    docs_df = documents(spark, [*texts.items(), (10, texts[10]), (None, texts[10])])
    leaks_df = find_contamination(docs_df, benchmark_df, block_bytes=2000)
    assert values(leaks_df, "doc_id item_id lcs_share answer_found") == [
        (10, 0, 1.0, True),
        (11, 1, 0.8, False),
        (12, 2, 0.6, True),
        (16, 6, 0.8, False),
        (17, 7, 1.0, True),
    ]


def test_recall_against_brute_force(spark, large_dir):
    benchmark = sample(large_dir, "benchmark")
    rng = random.Random(0)
    doc_tokens = [
        text.split()[:70]
        for text in sample(large_dir, "documents")["text"][:600].to_pylist()
    ]
    for seed, (tokens, item) in enumerate(
        zip(doc_tokens, 2 * benchmark["text"].to_pylist())
    ):
        pos = rng.randrange(len(tokens) + 1)
        tokens[pos:pos] = apply_random_edits(
            item.split(), len(item.split()) * (seed % 3) // 7, seed
        )
    texts = [" ".join(tokens) for tokens in doc_tokens]
    doc_terms = split_terms(pa.array(texts))
    item_terms = split_terms(benchmark["text"].combine_chunks())
    lcs_ratios = {
        (doc_id, item_id): common_subsequence_length(
            item_terms.of_text(item).tolist(), doc_terms.of_text(doc_id).tolist()
        )
        / item_terms.sizes[item]
        for doc_id in range(len(texts))
        for item, item_id in enumerate(benchmark["item_id"].to_pylist())
    }
    expected = {pair for pair, ratio in lcs_ratios.items() if ratio >= 0.7}
    leaks_df = find_contamination(
        documents(spark, enumerate(texts)), spark.createDataFrame(benchmark)
    )
    actual = set(values(leaks_df, "doc_id item_id"))
    assert len(expected) > 350 and len(actual & expected) >= 0.98 * len(expected)
    assert all(lcs_ratios[pair] >= 0.5 for pair in actual)


def test_keeps_all_rows_when_benchmark_has_no_text(spark):
    docs_df = documents(spark, [(1, "some text"), (None, None)])
    clean_df = drop_contaminated(
        docs_df, spark.createDataFrame([(1, None)], "item_id long, text string")
    )
    assert clean_df.columns == docs_df.columns and clean_df.count() == 2


def test_flags_long_excerpts_but_not_short_ones(spark):
    long_item = words(400, 1)
    short_item = words(59, 2)
    paraphrased = [
        f"other{pos}" if pos % 6 == 0 else word
        for pos, word in enumerate(long_item[150:250])
    ]
    excerpts = [
        long_item[:250],
        short_item[:35],
        paraphrased,
        long_item[205:235],
        long_item[:12],
        long_item[:250][::-1],
    ]
    texts = {
        n: " ".join([*words(70, 10 + n), *excerpt, *words(70, 20)])
        for n, excerpt in enumerate(excerpts)
    }
    texts |= {n: generate_text(200, n) for n in range(100, 150)}
    item_rows = [(1, " ".join(long_item)), (2, " ".join(short_item))]
    benchmark_df = spark.createDataFrame(item_rows, "item_id long, text string")
    leaks_df = find_contamination(documents(spark, texts.items()), benchmark_df)
    assert values(leaks_df, "doc_id item_id") == [(0, 1), (1, 2), (2, 1), (3, 1)]


def test_short_items_require_exact_match_and_min_length_to_drop_documents(spark):
    items = {size: words(size, size) for size in range(1, 8)}
    texts = {
        n: f"{generate_text(90, 20)} {', '.join(tokens)} {generate_text(n - 1, 21)}"
        for n, tokens in items.items()
    }
    texts |= {
        10: " x ".join(items[7]),
        11: " ".join(items[6][:3]),
        12: " ".join(items[6][3:]),
    }
    item_rows = [(size, " ".join(tokens)) for size, tokens in items.items()]
    benchmark_df = spark.createDataFrame(
        [*item_rows, (9, item_rows[2][1])], "item_id long, text string"
    )
    docs_df = documents(spark, texts.items(), partitions=1)
    assert values(
        find_contamination(docs_df, benchmark_df), "doc_id item_id item_words"
    ) == sorted([(3, 9, 3), *((size, size, size) for size in items)])
    retained_ids = {
        doc_id
        for (doc_id,) in values(drop_contaminated(docs_df, benchmark_df), "doc_id")
    }
    assert texts.keys() - retained_ids == {6, 7}
