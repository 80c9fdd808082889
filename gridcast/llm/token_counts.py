"""Exact BPE token counts that skip merging for pre-tokens known to encode as a single token."""

import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridcast.llm.arrays import sizes_to_offsets
from gridcast.llm.words import text_chunks, utf8_bytes

CACHED_PIECES = 500_000
CACHED_PIECE_LENGTH = 64


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary entries that encode to exactly their own token.

    Vocabulary membership is not enough, since a higher-priority merge can segment a string
    differently. Each entry is therefore verified by tokenizing it once, before any text is read.
    """
    model = tokenizer.model
    return frozenset(
        entry
        for entry, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
        if [token.id for token in model.tokenize(entry)] == [token_id]
    )


def _get_added_tokens(tokenizer_json: str) -> list[str]:
    """Return the added tokens, which are split out before pre-tokenization.

    Raises ``ValueError`` if the tokenizer is not plain byte-level BPE.
    """
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        config["model"]["type"] != "BPE"
        or config["model"].get("dropout")
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE without a normalizer can be counted."
        )
    return sorted((token["content"] for token in added_tokens), key=len, reverse=True)


def _split_into_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed pre-token boundaries.

    A space with a visible ASCII character on at least one side always starts a pre-token. Returns
    the pieces and the index of each text's first piece.
    """
    data, text_starts = utf8_bytes(texts)
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[text_starts] = True
    is_visible = (data > 0x20) & (data < 0x7F)
    is_split = is_text_start.copy()
    is_split[1:-2] |= (data[1:-1] == 0x20) & (
        is_visible[:-2] | is_visible[2:] & ~is_text_start[2:-1]
    )
    starts = np.flatnonzero(is_split)
    buffers = [None, pa.py_buffer(starts), pa.py_buffer(data)]
    pieces = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, buffers)
    return pieces, np.searchsorted(starts, text_starts)


class TokenCounter:
    """Per-task token counter that caches counts to avoid retokenizing repeated pieces."""

    def __init__(
        self,
        tokenizer_json: str,
        single_tokens: frozenset[str],
        added_tokens: list[str],
    ):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self.merge = tokenizer.model.tokenize
        self.whole = single_tokens
        self.added = "|".join(map(re.escape, added_tokens)) or r"[^\s\S]"
        self.known: dict[str, int] = {}

    def _count_piece(self, piece: str) -> int:
        count = 0
        for pre_token, _ in self.pre_tokenize(piece):
            count += 1 if pre_token in self.whole else len(self.merge(pre_token))
        if len(self.known) < CACHED_PIECES and len(piece) <= CACHED_PIECE_LENGTH:
            self.known[piece] = count
        return count

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        segments = pc.split_pattern_regex(texts.fill_null(""), self.added)
        n_segments = segments.value_lengths().to_numpy()
        pieces, first_piece = _split_into_pieces(segments.flatten())
        encoded = pieces.dictionary_encode()
        counts = [
            self.known.get(p) or self._count_piece(p)
            for p in encoded.dictionary.to_pylist()
        ]
        token_offsets = sizes_to_offsets(
            np.array(counts, np.int64)[encoded.indices.to_numpy()]
        )
        return (
            np.diff(token_offsets[first_piece[sizes_to_offsets(n_segments)]])
            + n_segments
            - 1
        )


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, using a byte-level BPE JSON file.

    Counts match the ``tokenizers`` library without BOS or EOS tokens; a special token that appears
    in the text counts as one token. The file is read on the driver and broadcast to the executors.
    No shuffle is required.

    Null text is treated as empty, and texts are never truncated. Duplicate rows and null ids are
    preserved, other columns are ignored, and empty input produces no rows.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    added_tokens = _get_added_tokens(tokenizer_json)
    single_tokens = whole_tokens(Tokenizer.from_str(tokenizer_json))
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_json, single_tokens, added_tokens)
    )

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(*tokenizer_bc.value)
        for chunk in text_chunks(batches, 8 << 20):
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_bytes": pc.binary_length(chunk["text"])
                    .fill_null(0)
                    .cast(pa.int64()),
                    "n_tokens": counter.count(chunk["text"]),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        count_batch_tokens, "doc_id long, n_bytes long, n_tokens long"
    )
