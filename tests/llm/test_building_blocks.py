"""Test word hashing, the repeated-key join, connected components and scratch tables."""

import random
from collections import defaultdict
from contextlib import ExitStack
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridcast.llm import postings, workspace
from gridcast.llm.components import connected_components
from gridcast.llm.words import split_terms, split_words, text_chunks
from gridcast.llm.workspace import materialize, scratch_tables
from tests.helpers import values
from tests.llm.corpus import documents, label_connected_components, words

TEXTS = st.lists(
    st.none() | st.text("aAbé\0  \t\n\x0b", max_size=40), min_size=1, max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashes_match_iff_words_match(texts):
    tokenized = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [(text or "").encode().lower().split() for text in texts]
    assert tokenized.sizes.tolist() == [len(tokens) for tokens in expected]
    pairs = set(zip(tokenized.hashes.tolist(), sum(expected, [])))
    assert (
        len(pairs)
        == len({word_hash for word_hash, _ in pairs})
        == len({word for _, word in pairs})
    )


def test_split_terms_ignores_unicode_case_and_punctuation():
    terms = split_terms(pa.array(["“ÉTÉ”—Ночь, x_1!", "été ночь x 1"]))
    assert terms.of_text(0).tolist() == terms.of_text(1).tolist()


def test_chunking_does_not_split_texts():
    texts = ["a" * 10, None, "b" * 100, "", "c"]
    chunks = list(text_chunks([pa.record_batch({"text": texts})], max_bytes=8))
    assert len(chunks) == 3
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts


@pytest.mark.parametrize(
    "fan_out", [postings.FAN_OUT, 7, 4], ids=["once", "twice", "thrice"]
)
def test_repeated_key_counts_are_exact_under_skew(spark, monkeypatch, fan_out):
    monkeypatch.setattr(postings, "FAN_OUT", fan_out)
    tokens_by_doc = {
        n: words(20, n, vocabulary=9000) + ["hot"] * 10 for n in range(-5, 600)
    }
    inverted_index = defaultdict(list)
    for doc_id, tokens in tokens_by_doc.items():
        for position, word in enumerate(tokens):
            inverted_index[word].append((doc_id, position))
    expected = [
        (*entry, len(entries), *entries[0])
        for entries in inverted_index.values()
        for entry in entries
        if len(entries) > 1
    ]

    def extract_word_postings(chunk):
        tokenized = split_words(chunk)
        return (
            tokenized.hashes,
            tokenized.owners,
            np.arange(len(tokenized.hashes)) - tokenized.offsets[tokenized.owners],
        )

    docs_df = documents(
        spark, [(doc_id, " ".join(tokens)) for doc_id, tokens in tokens_by_doc.items()]
    )
    with scratch_tables(spark) as write_scratch:
        repeated_df = postings.find_repeated_keys(
            docs_df.select("doc_id", "text"), extract_word_postings, write_scratch, 3000
        )
        assert values(
            repeated_df, "doc_id position occurrences first_doc first_position"
        ) == sorted(expected)


def test_hot_key_is_preaggregated_to_one_entry_per_chunk():
    bucket_sizes = defaultdict(int)
    for chunk in range(50):
        doc_ids = np.arange(100) + 100 * chunk
        for row in postings._pack(
            np.full(100, 7, np.uint64), doc_ids, doc_ids * 0, 1000
        ).to_pylist():
            bucket_sizes[row["bucket"]] += len(row["keys"]) // 8
    assert (
        bucket_sizes[7] == 50
        and max(bucket_sizes.values()) < 400
        and sum(bucket_sizes.values()) == 5000
    )


def test_second_shuffle_round_keeps_rows_packed_and_preaggregates_hot_key():
    def shuffle_to_buckets(chunks, lanes):
        packed = pa.Table.from_batches(
            [
                postings._pack(*chunk, 16, lanes, weights, bucket_offset)
                for *chunk, weights, bucket_offset in chunks
            ]
        )
        assert len(packed) <= 16 * len(chunks)
        bucket_ids = packed["bucket"].to_numpy()
        return {
            int(n): postings._unpack(packed.filter(bucket_ids == n))
            for n in np.unique(bucket_ids)
        }

    keys = np.random.default_rng(0).integers(2**64, size=(2048, 90), dtype=np.uint64)
    keys[:, :30] = 7
    doc_ids = np.arange(keys.size).reshape(keys.shape)
    first_round = shuffle_to_buckets(
        [(chunk_keys, ids, 0 * ids, 1, 0) for chunk_keys, ids in zip(keys, doc_ids)],
        lanes=16,
    )
    second_round = shuffle_to_buckets(
        [(*entries, n // 16 * 16) for n, entries in first_round.items()], lanes=1
    )
    for bucket_id, (bucket_keys, _, _, weights) in second_round.items():
        assert (bucket_keys[weights > 0] % 256 == bucket_id).all() and len(
            bucket_keys
        ) < 5 * keys.size / 256
    bucket_keys, _, _, weights = second_round[7]
    assert (
        weights[bucket_keys == 7].sum() == 30 * 2048
        and np.count_nonzero(weights[bucket_keys == 7]) <= 16
    )


def test_connected_components_handles_long_path_star_and_duplicate_edges(spark):
    path = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *[(199, n) for n in range(100, 199)],
        (7000, 7000),
        (51, 50),
        (50, 51),
    ]
    expected = label_connected_components({n for edge in edges for n in edge}, edges)
    with scratch_tables(spark) as write_scratch:
        components_df = connected_components(
            spark.createDataFrame(edges, "id long, other long"), write_scratch
        )
        assert values(components_df, "id component_id") == sorted(
            (n, c) for n, c in expected.items() if n != c
        )


def test_scratch_tables_are_deleted_and_materialized_tables_persist(spark):
    with scratch_tables(spark) as write_scratch:
        scratch_df = write_scratch(spark.range(3))
        files = [Path(urlparse(uri).path) for uri in scratch_df.inputFiles()]
        materialized_df = materialize(scratch_df, "test")
    assert all(
        path.is_relative_to(spark.conf.get("spark.checkpoint.dir")) for path in files
    )
    assert files and not any(path.exists() for path in files)
    assert materialized_df.count() == 3


def test_overlapping_writes_restore_session_config(spark):
    original_value = spark.conf.get(workspace.SHUFFLE_CLEANUP_CONF)
    with ExitStack() as first, ExitStack() as second:
        for stack in (first, second):
            stack.enter_context(workspace.shuffle_cleanup(spark))
        first.close()
        assert spark.conf.get(workspace.SHUFFLE_CLEANUP_CONF) == "true"
    assert spark.conf.get(workspace.SHUFFLE_CLEANUP_CONF) == original_value


def test_each_context_restores_its_own_config_even_on_error(spark):
    conf_keys = workspace.ARROW_BATCH_BYTES_CONF, workspace.SHUFFLE_CLEANUP_CONF
    original_values = [spark.conf.get(key) for key in conf_keys]
    with pytest.raises(InterruptedError), workspace.session_setting(
        spark, conf_keys[0], 4096
    ):
        workspace.materialize(spark.range(1), "one-row")
        assert [spark.conf.get(key) for key in conf_keys] == [
            "4096",
            original_values[1],
        ]
        raise InterruptedError
    assert [spark.conf.get(key) for key in conf_keys] == original_values
