"""Measure each source's vocabulary divergence from its language and from every other source.

A *group* is a (language, source) pair. Each group assigns every vocabulary term a smoothed
probability ``p``, stored as an integer in parts per billion. The per-term divergence between two
groups is ``(p - q)**2 / (p + q)``, rounded down.

Summing over terms for all pairs of groups has the structure of a sparse matrix product and is
computed row by row (Gustavson, 1978). Each group looks up its terms in the inverted index and
scatter-adds into a dense accumulator with one slot per peer, so pairs of postings are never
materialized as rows. Terms missing from a group still get that group's *baseline* probability. The
accumulator is therefore initialized as if no terms were shared, then corrected for shared terms.

Terms are hash-partitioned into *shards* of bounded size. Each shard yields one dense row per group
and these rows sum exactly, so even a source with a third of the corpus does not cause skew.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    find_runs,
    to_list_array,
)
from gridcast.llm.expressions import null_to_empty, integer_divide, multiply_as_decimal
from gridcast.llm.words import text_chunks, utf8_bytes
from gridcast.llm.workspace import materialize, scratch_tables
from gridcast.operators.skew import lookup_join, repartition_for_compute

SCALE = 1_000_000_000
SMOOTHING = 2
SHARD_POSTINGS = 250_000

_GROUP_KEY = ["lang", "source"]
_COUNT_CHUNK_BYTES = 8 << 20
_TERM_COUNT_SCHEMA = (
    "lang string, source string, term string, occurrences long, docs long"
)
_DIVERGENCE_SCHEMA = "lang string, member long, sums array<long>"

# A term is a run of ASCII letters (lowercased) and non-ASCII characters.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalpha())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


def _count_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
    """Compute term and document frequencies per group and term for a chunk of documents."""
    data, offsets = utf8_bytes(chunk["text"])
    buffers = pa.py_buffer(offsets), pa.py_buffer(
        data.tobytes().translate(_NORMALIZATION_TABLE)
    )
    tokens = pc.ascii_split_whitespace(
        pa.LargeStringArray.from_buffers(len(chunk), *buffers)
    )
    terms = tokens.flatten().dictionary_encode()

    # Renumber documents by group so that a single sort orders by term, group and document.
    langs, sources = (
        chunk[name].dictionary_encode().indices.to_numpy() for name in _GROUP_KEY
    )
    by_group = np.lexsort((sources, langs))
    doc_ranks = np.argsort(by_group)[tokens.value_parent_indices().to_numpy()]
    term_doc_keys = np.sort(
        terms.indices.to_numpy().astype(np.int64) * len(chunk) + doc_ranks
    )
    key_starts, term_freqs = find_runs(term_doc_keys)
    term_idx, doc_rank = np.divmod(term_doc_keys[key_starts], len(chunk))
    doc_idx = by_group[doc_rank]
    starts, doc_freqs = find_runs(term_idx, langs[doc_idx], sources[doc_idx])
    counts = pa.record_batch(
        {
            **{name: chunk[name].take(doc_idx[starts]) for name in _GROUP_KEY},
            "term": terms.dictionary.take(term_idx[starts]).cast(pa.string()),
            "occurrences": np.add.reduceat(term_freqs, starts),
            "docs": doc_freqs,
        }
    )
    return counts.filter(pc.not_equal(counts["term"], ""))


def _build_postings(texts: DataFrame, min_docs: int) -> DataFrame:
    """Count each term per group (``occurrences``) and per language (``in_lang``).

    Terms found in fewer than ``min_docs`` documents of a language are dropped.
    """
    window = Window.partitionBy("lang", "term")
    return (
        texts.mapInArrow(
            lambda batches: map(_count_chunk, text_chunks(batches, _COUNT_CHUNK_BYTES)),
            _TERM_COUNT_SCHEMA,
        )
        .groupBy(*_GROUP_KEY, "term")
        .agg(F.sum("occurrences").alias("occurrences"), F.sum("docs").alias("docs"))
        .withColumns(
            {
                "in_lang": F.sum("occurrences").over(window),
                "docs": F.sum("docs").over(window),
            }
        )
        .filter(F.col("docs") >= min_docs)
        .drop("docs")
    )


def _smoothed_probability(occurrences: Column | int, total_col: str) -> Column:
    numerator = multiply_as_decimal(F.lit(occurrences) + SMOOTHING, SCALE)
    return 1 + integer_divide(
        numerator, F.col(total_col) + SMOOTHING * F.col("vocabulary")
    )


def _build_groups(
    texts: DataFrame, postings: DataFrame, postings_per_shard: int
) -> DataFrame:
    """Return all groups, even those without terms, with a 0-based ``member`` index per language."""
    window = Window.partitionBy("lang")
    totals = postings.groupBy(*_GROUP_KEY).agg(F.sum("occurrences").alias("total"))
    vocabularies = postings.groupBy("lang").agg(
        F.count_distinct("term").alias("vocabulary"),
        F.ceil(F.count("*") / postings_per_shard).alias("shards"),
    )
    return (
        texts.select(*_GROUP_KEY)
        .distinct()
        .join(totals, _GROUP_KEY, "left")
        .join(vocabularies, "lang", "left")
        .fillna({"total": 0, "vocabulary": 0, "shards": 1})
        .withColumns(
            {
                "member": F.row_number().over(window.orderBy("source")).cast("long")
                - 1,
                "lang_total": F.sum("total").over(window),
                "baseline": F.when(
                    F.col("vocabulary") > 0, _smoothed_probability(0, "total")
                ).otherwise(1),
            }
        )
    )


def _divergence_term(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def divergence_rows(
    members: np.ndarray, terms: np.ndarray, p: np.ndarray, baselines: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each group's divergence from every peer, summed over the terms in these postings.

    Posting ``i`` is ``(members[i], terms[i], p[i])``. Member and term indices are 0-based and
    contiguous.
    """
    by_term = np.argsort(terms, kind="stable")
    by_member = np.lexsort((p, members))
    group_freqs = np.bincount(terms)
    term_starts = sizes_to_offsets(group_freqs)
    member_starts = sizes_to_offsets(np.bincount(members, minlength=len(baselines)))
    # Divergence from a baseline depends only on a term's count. Groups have few distinct counts,
    # so run-length encode them.
    runs = by_member[run_start_mask(members[by_member], p[by_member])]
    run_lengths = find_runs(members[by_member], p[by_member])[1]

    for member, baseline in enumerate(baselines):
        baseline_div = _divergence_term(baseline, baselines)
        sums = len(group_freqs) * baseline_div
        is_member = members[runs] == member
        for member_p, count in zip(p[runs[is_member]], run_lengths[is_member]):
            sums += count * (_divergence_term(member_p, baselines) - baseline_div)
        peers = members[runs]
        np.add.at(
            sums,
            peers,
            run_lengths * (_divergence_term(baseline, p[runs]) - baseline_div[peers]),
        )

        postings = by_member[member_starts[member] : member_starts[member + 1]]
        shared = by_term[
            concat_ranges(term_starts[terms[postings]], group_freqs[terms[postings]])
        ]
        peers = members[shared]
        member_p = np.repeat(p[postings], group_freqs[terms[postings]])
        peer_p = p[shared]
        initial_div = (
            _divergence_term(member_p, baselines[peers])
            + _divergence_term(baseline, peer_p)
            - baseline_div[peers]
        )
        np.add.at(sums, peers, _divergence_term(member_p, peer_p) - initial_div)
        yield sums


def _compute_shard_divergence(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one shard's dense divergence rows. Input rows with a null term carry the baselines."""
    shard = pa.Table.from_batches(list(batches))
    baselines = shard.filter(shard["term"].is_null()).sort_by("member")["p"].to_numpy()
    postings = shard.drop_null()
    terms = postings["term"].combine_chunks().dictionary_encode().indices.to_numpy()
    members = postings["member"].to_numpy()
    p = postings["p"].to_numpy()
    for member, sums in enumerate(divergence_rows(members, terms, p, baselines)):
        row = {"lang": [shard["lang"][0].as_py()], "member": [member]}
        yield pa.record_batch({**row, "sums": to_list_array(sums, [0, len(sums)])})


def _compute_pairwise_divergence(term_probs: DataFrame, groups: DataFrame) -> DataFrame:
    term_shard = F.pmod(F.xxhash64("term"), "shards").alias("shard")
    all_shards = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    shards = term_probs.select("lang", term_shard, "member", "term", "p").union(
        groups.select("lang", all_shards, "member", F.lit(None), "baseline")
    )
    source_names = groups.select("lang", "member", "source")
    return (
        repartition_for_compute(shards, ["lang", "shard"])
        .groupBy("lang", "shard")
        .applyInArrow(_compute_shard_divergence, _DIVERGENCE_SCHEMA)
        .select("lang", "member", F.posexplode("sums").alias("peer", "value"))
        .filter("peer != member")
        .groupBy("lang", "member", "peer")
        .agg(F.sum("value").alias("value"))
        .join(source_names.toDF("lang", "peer", "item"), ["lang", "peer"])
        .join(source_names, ["lang", "member"])
        .select(*_GROUP_KEY, F.lit("pair").alias("part"), "item", "value")
    )


def _find_overrepresented_terms(term_probs: DataFrame) -> DataFrame:
    p = F.col("p")
    q = _smoothed_probability(F.col("in_lang"), "lang_total")
    divergence = integer_divide((p - q) * (p - q), p + q).alias("value")
    output_cols = F.lit("term").alias("part"), F.col("term").alias("item"), divergence
    return term_probs.filter(p > q).select(*_GROUP_KEY, *output_cols)


def _rank_items(items: DataFrame) -> DataFrame:
    window = Window.partitionBy(*_GROUP_KEY).orderBy(F.desc("value"), "item")
    return items.withColumn("rank", F.row_number().over(window))


def audit_sources(
    docs: DataFrame,
    min_docs: int = 10,
    top_terms: int = 10,
    postings_per_shard: int = SHARD_POSTINGS,
) -> DataFrame:
    """Compute exact vocabulary divergence rankings for each source.

    The result has ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. A language's
    vocabulary consists of the terms found in at least ``min_docs`` of its documents. Rows with
    part 'pair' rank the language's other sources by divergence over the full vocabulary. Rows with
    part 'term' list the ``top_terms`` terms most overrepresented in the source relative to its
    language. Ties are broken by ``item`` in ascending UTF-8 order, and ``postings_per_shard``
    never affects the result.

    A null text, language or source is treated as an empty string. A group with no vocabulary terms
    uses its baseline for all of them, and a language with an empty vocabulary has pairs of value
    0. Texts are never truncated or shuffled. Every row counts as a document, including duplicates.
    Ids and other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(
        *[null_to_empty(docs[name]).alias(name) for name in (*_GROUP_KEY, "text")]
    )
    with scratch_tables(docs.sparkSession) as store:
        postings = store(_build_postings(texts, min_docs))
        groups = store(_build_groups(texts, postings, postings_per_shard))
        term_probs = lookup_join(postings, groups, _GROUP_KEY, "inner")
        term_probs = term_probs.withColumn(
            "p", _smoothed_probability(F.col("occurrences"), "total")
        )
        terms = _rank_items(_find_overrepresented_terms(term_probs)).filter(
            F.col("rank") <= top_terms
        )
        return materialize(
            _rank_items(_compute_pairwise_divergence(term_probs, groups)).union(terms),
            "source-divergence",
        )
