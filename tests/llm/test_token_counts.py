"""Tests that compare token counts with the reference tokenizers library."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from gridcast.llm import queries
from gridcast.llm.token_counts import TokenCounter, count_tokens, whole_tokens
from tests.helpers import sample, values
from tests.llm.corpus import documents, generate_text

SPECIAL_TOKEN = "<|endoftext|>"
TEXT_FRAGMENTS = [
    *" \n\t\x1c\x85 　'as1.é🙂\0",
    " ",
    "  ",
    "'ll",
    " the",
    SPECIAL_TOKEN,
    SPECIAL_TOKEN[:-1],
]


@pytest.fixture(scope="module")
def path():
    return str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def counter(library):
    return TokenCounter(library.to_str(), whole_tokens(library), [SPECIAL_TOKEN])


def count_reference_tokens(library, texts):
    return [len(library.encode(text or "", add_special_tokens=False)) for text in texts]


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_counts_match_reference_for_arbitrary_text(library, counter, texts):
    assert counter.count(
        pa.array(texts, pa.string())
    ).tolist() == count_reference_tokens(library, texts)


def test_whole_tokens_excludes_entries_unreachable_by_merges():
    vocabulary = {
        token: token_id for token_id, token in enumerate("a b c ab bc abc".split())
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    assert whole_tokens(tokenizer) == vocabulary.keys() - {"abc"}
    counter = TokenCounter(tokenizer.to_str(), whole_tokens(tokenizer), [])
    assert counter.count(pa.array(["abc", "ab"])).tolist() == [2, 1]


def test_whole_tokens_skip_bpe_merges(counter, monkeypatch):
    monkeypatch.setattr(counter, "merge", None)
    assert counter.count(pa.array(["These words are whole, all seven"])).tolist() == [7]


def test_counts_tokens_for_edge_case_rows(spark, path, library):
    rows = [
        (1, None),
        (2, ""),
        (3, "é"),
        (3, "é"),
        (4, generate_text(100_000, 1)),
        (5, "ab" * 20_000),
        (None, SPECIAL_TOKEN),
    ]
    expected = [
        (doc_id, len((text or "").encode()), *count_reference_tokens(library, [text]))
        for doc_id, text in rows
    ]
    assert (
        values(count_tokens(documents(spark, rows), path), "doc_id n_bytes n_tokens")
        == expected
    )


def test_rejects_non_byte_level_tokenizer(spark, path):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), Path(path).with_name("word_bpe_49k.json"))


def test_counts_match_reference_for_sample_corpus(spark, sample_dir, library):
    docs = sample(sample_dir, "documents").sort_by("doc_id").to_pydict()
    expected = [
        (doc_id, count, count > 1024)
        for doc_id, count in zip(
            docs["doc_id"], count_reference_tokens(library, docs["text"])
        )
    ]
    assert (
        values(queries.token_counts(spark, sample_dir), "doc_id n_tokens over_limit")
        == expected
    )
