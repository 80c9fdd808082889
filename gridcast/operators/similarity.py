"""Exact top-1 string similarity join that avoids comparing each query text with every name.

Similarity is the Ratcliff-Obershelp ratio: twice the matched characters divided by the combined
length. Names go into an inverted index of character trigrams and are searched in two phases:

1. Compare a text with the names that contain its rarest trigrams. The best match sets the text's
   similarity threshold (the ``floor`` column).
2. Apply prefix filtering: a name that meets the threshold can lack at most k of the text's
   trigrams, so it must contain one of the k + 1 rarest. If the threshold is too low for this, the
   same argument still applies to unigrams. Each text uses the cheaper option, or falls back to
   the empty n-gram, which matches all names.

The posting list of a frequent n-gram is tiled by name length, and a text skips tiles that cannot
meet its threshold on length alone. Within a tile, character overlap gives an upper bound on each
name's ratio.
"""

from collections.abc import Iterable, Iterator, Sequence
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridcast.operators.skew import TILE_ROWS, tile_join_inputs, lookup_join
from gridcast.session import truncate_lineage

NGRAM_SIZE = 3
THRESHOLD_NGRAMS = 3

_LETTER_BUCKETS = 128
_ROUNDING_TOLERANCE = 1e-9
# Approximate cost of sending a text to one more tile, measured in name comparisons.
_VISIT_COST = 16
# Sentinel length band for an n-gram whose whole posting list fits in one tile.
_ANY_LENGTH = -1


def _letter_counts(texts: Sequence[str]) -> np.ndarray:
    """Return a character count matrix with one row per bucket and one column per text."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    text_indices = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    flat_indices = code_points % _LETTER_BUCKETS * len(texts) + text_indices
    return np.bincount(flat_indices, minlength=_LETTER_BUCKETS * len(texts)).reshape(
        _LETTER_BUCKETS, -1
    )


def find_most_similar(
    texts: Sequence[str], names: Sequence[str], thresholds: float | Iterable[float]
) -> Iterator[tuple[float, str] | None]:
    """Yield each text's best ``(similarity, name)``, or None if no name meets its threshold.

    Ties go to the name that sorts last. Candidates are scored in descending order of their upper
    bound, stopping once none can beat the best match.
    """
    name_counts = _letter_counts(names)
    name_lengths = name_counts.sum(axis=0)
    thresholds = np.broadcast_to(thresholds, len(texts))
    for text, counts, threshold in zip(texts, _letter_counts(texts).T, thresholds):
        overlap = np.minimum(name_counts[counts > 0], counts[counts > 0, None]).sum(
            axis=0
        )
        upper_bounds = 2.0 * overlap / (name_lengths + len(text))
        candidate_indices = np.flatnonzero(upper_bounds >= threshold)
        matcher = SequenceMatcher(b=text, autojunk=False)
        best = None
        for index in candidate_indices[np.argsort(-upper_bounds[candidate_indices])]:
            if best and upper_bounds[index] < best[0]:
                break
            matcher.set_seq1(names[index])
            candidate = (matcher.ratio(), names[index])
            if candidate[0] >= threshold and (best is None or candidate > best):
                best = candidate
        yield best


def _ngrams(text_col: str) -> Column:
    """Tokenize a column into newline-padded trigrams, unigrams and the empty n-gram."""

    def ngrams_of_size(text: Column, size: int) -> Column:
        starts = F.sequence(F.lit(1), F.length(text) - size + 1)
        return F.transform(starts, lambda start: text.substr(start, F.lit(size)))

    padding = F.lit("\n" * (NGRAM_SIZE - 1))
    return F.concat(
        ngrams_of_size(F.concat(padding, text_col, padding), NGRAM_SIZE),
        ngrams_of_size(F.col(text_col), 1),
        F.lit([""]),
    )


def _passes_length_filter(length: Column, threshold: Column | float) -> Column:
    """Check whether a name of this length could meet the similarity threshold for ``text``."""
    text_length = F.length("text")
    return (
        2 * F.least(text_length, length) / (text_length + length)
        >= threshold - _ROUNDING_TOLERANCE
    )


def _prefix_filter_ngrams(ngrams_col: str, size: int) -> Column:
    """Return the rarest n-grams, at least one of which occurs in any name that meets ``floor``.

    Returns null if the threshold is too low to guarantee a shared n-gram. An unmatched character
    in ``text`` invalidates up to ``size`` n-grams, and one in the name up to ``size - 1``. The
    threshold bounds a weighted sum of the two counts, so the worst case has only one kind.
    """
    threshold = F.col("floor")
    mismatch_budget = 2 * F.length("text") * (1 - threshold)
    max_loss_rate = F.greatest(
        size / (2 - threshold), (size - 1) / F.greatest(threshold, F.lit(0.01))
    )
    max_missing = F.floor(mismatch_budget * max_loss_rate + _ROUNDING_TOLERANCE).cast(
        "int"
    )
    return F.when(
        max_missing < F.size(ngrams_col),
        F.array_distinct(F.slice(ngrams_col, 1, max_missing + 1)),
    )


def _rank_ngrams_by_rarity(
    texts: DataFrame, ngram_stats: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Collect each text's trigrams, unigrams and empty n-gram into arrays sorted rarest first."""
    entry = F.struct(F.coalesce("names", F.lit(0)).alias("names"), "gram", "lengths")
    sizes = {"grams": NGRAM_SIZE, "letters": 1, "everyone": 0}

    def collect_ngrams(size: int) -> Column:
        return F.sort_array(F.collect_list(F.when(F.length("gram") == size, entry)))

    return (
        texts.select(*on, "text", F.explode(_ngrams("text")).alias("gram"))
        .transform(lookup_join, ngram_stats, [*on, "gram"])
        .groupBy(*on, "text")
        .agg(*[collect_ngrams(size).alias(name) for name, size in sizes.items()])
    )


def _search_tile(texts: pa.Table, names: pa.Table) -> pa.Table:
    strings = texts["text"].to_pylist(), names["name"].to_pylist()
    matches = [
        best or (None, None)
        for best in find_most_similar(*strings, texts["floor"].to_numpy())
    ]
    return (
        texts.select(range(texts.column_names.index("text") + 1))
        .append_column(
            "similarity", pa.array([score for score, _ in matches], pa.float64())
        )
        .append_column("name", pa.array([name for _, name in matches], pa.string()))
        .append_column("compared", pa.repeat(len(names), len(texts)))
    )


def _compare_in_tiles(
    probes: DataFrame,
    names: DataFrame,
    on: Sequence[str],
    blocking_keys: Sequence[str],
    tile_rows: int,
) -> DataFrame:
    left, right, tile_key = tile_join_inputs(
        probes, names, [*on, *blocking_keys], tile_rows
    )
    match_schema = StructType.fromDDL("similarity double, name string, compared bigint")
    schema = StructType(
        [*probes.select(*on, "text").schema, *match_schema]
    ).toNullable()
    return (
        left.groupBy(*tile_key)
        .cogroup(right.groupBy(*tile_key))
        .applyInArrow(_search_tile, schema)
    )


def _select_best_match(matches: DataFrame, on: Sequence[str]) -> DataFrame:
    best_match = F.max(F.struct("similarity", "name")).alias("best")
    aggregated = matches.groupBy(*on, "text").agg(
        best_match, F.sum("compared").alias("compared")
    )
    return aggregated.select(*on, "text", "best.*", "compared")


def _search_postings(
    texts: DataFrame,
    ngrams: Column,
    postings: DataFrame,
    on: Sequence[str],
    tile_rows: int,
) -> DataFrame:
    """Probe the given n-grams' postings for the best name meeting ``floor``, per text and tile."""
    candidate_lengths = F.filter(
        "lengths", lambda length: _passes_length_filter(length, F.col("floor"))
    )
    bands = F.array_distinct(
        F.transform(candidate_lengths, lambda length: _length_band(length, tile_rows))
    )
    probes = texts.select(*on, "text", "floor", F.inline(F.array_distinct(ngrams)))
    probes = probes.select(*on, "text", "floor", "gram", F.explode(bands).alias("band"))
    return _compare_in_tiles(probes, postings, on, ["gram", "band"], tile_rows)


def _length_band(length: Column, tile_rows: int) -> Column:
    return F.when(F.col("names") > tile_rows, length).otherwise(_ANY_LENGTH)


def _cheapest_ngrams(*candidates: Column) -> Column:
    """Return the n-gram list with the lowest probe cost: a candidate, or the empty n-gram."""

    def add_probe_cost(acc: Column, name_count: Column) -> Column:
        return acc + F.when(name_count > 0, name_count + _VISIT_COST).otherwise(0)

    def with_cost(ngrams: Column) -> Column:
        cost = F.aggregate(ngrams["names"], F.lit(0).cast("bigint"), add_probe_cost)
        return F.when(
            ngrams.isNotNull(), F.struct(cost.alias("work"), ngrams.alias("grams"))
        )

    return F.least(*map(with_cost, [F.col("everyone"), *candidates]))["grams"]


def _two_phase_search(
    texts: DataFrame, names: DataFrame, on: Sequence[str], cutoff: float, tile_rows: int
) -> DataFrame:
    """Return the union of each text's candidate matches from both search phases."""
    postings = names.select(
        *on, "name", F.explode(F.array_distinct(_ngrams("name"))).alias("gram")
    )
    lengths = F.sort_array(F.collect_set(F.length("name"))).alias("lengths")
    ngram_stats = postings.groupBy(*on, "gram").agg(
        F.count("*").alias("names"), lengths
    )
    seed_ngrams = F.slice(
        F.filter("grams", lambda ngram: ngram["names"] > 0), 1, THRESHOLD_NGRAMS
    )
    ranked = _rank_ngrams_by_rarity(texts, ngram_stats, on).withColumn(
        "rarest", _cheapest_ngrams(seed_ngrams)
    )
    ranked = truncate_lineage(ranked)
    query_ngrams = ranked.select(
        *on, F.inline(F.concat("grams", "letters", "everyone"))
    )
    query_ngrams = query_ngrams.drop("lengths").distinct()
    postings = lookup_join(postings, query_ngrams, [*on, "gram"], "inner")
    band = _length_band(F.length("name"), tile_rows).alias("band")
    postings = truncate_lineage(postings.select(*on, "name", "gram", band))

    rarest = F.col("rarest")
    seed_matches = _search_postings(
        ranked.withColumn("floor", F.lit(cutoff)), rarest, postings, on, tile_rows
    )
    seed_matches = truncate_lineage(_select_best_match(seed_matches, on))

    remaining = ranked.join(seed_matches, [*on, "text"], "left").filter(
        rarest != F.col("everyone")
    )
    remaining = remaining.withColumn("floor", F.coalesce("similarity", F.lit(cutoff)))
    prefix_ngrams = _cheapest_ngrams(
        _prefix_filter_ngrams("grams", NGRAM_SIZE), _prefix_filter_ngrams("letters", 1)
    )
    return seed_matches.union(
        _search_postings(
            remaining, F.array_except(prefix_ngrams, rarest), postings, on, tile_rows
        )
    )


def find_best_matches(
    texts: DataFrame,
    names: DataFrame,
    on: Sequence[str],
    cutoff: float,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Match each distinct, non-empty ``text`` to the most similar ``name`` with the same ``on`` key.

    Adds the ``similarity`` and the number of names ``compared``. Ties go to the name that sorts
    last, and texts with no match at or above ``cutoff`` are dropped. Names are indexed only for
    keys that occur in ``texts`` and where a full scan would cost more than the first phase alone.
    """
    lengths = F.collect_set(F.length("name")).alias("lengths")
    needs_index = (F.count("*") > THRESHOLD_NGRAMS * _VISIT_COST).alias("many")
    texts = lookup_join(
        texts, names.groupBy(*on).agg(needs_index, lengths), on, "inner"
    )
    texts = texts.filter(
        F.exists("lengths", lambda length: _passes_length_filter(length, cutoff))
    )
    texts = truncate_lineage(
        texts.select(*on, "text", F.lit(cutoff).alias("floor"), "many")
    )
    matches = _compare_in_tiles(texts.filter("NOT many"), names, on, [], tile_rows)
    index_queries = texts.filter("many")
    if not index_queries.isEmpty():
        names_to_index = lookup_join(
            names, index_queries.select(*on).distinct(), on, "left_semi"
        )
        matches = matches.union(
            _two_phase_search(index_queries, names_to_index, on, cutoff, tile_rows)
        )
    return _select_best_match(matches, on).dropna(subset=["name"])
