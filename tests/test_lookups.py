"""Tests for event, round and circuit lookups against brute-force search."""

import random
import re
from collections import defaultdict
from difflib import SequenceMatcher

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridcast.functions.patterns import (
    is_valid_pattern,
    extract_required_literals,
    required_literals_column,
)
from gridcast.operators import circuits
from gridcast.operators.similarity import find_best_matches, find_most_similar
from gridcast.plans import lookups
from tests.helpers import make_df, sample, values


def similarity(name, text):
    return SequenceMatcher(a=name, b=text, autojunk=False).ratio()


def match_by_brute_force(text, races):
    """Search all of a season's races and return (method, round, name, similarity)."""
    for round_no, name in sorted(races):
        if text.lower() in name.lower():
            return "contains", round_no, name, None
    candidates = [(similarity(name, text), name, -round_no) for round_no, name in races]
    ratio, name, negated_round = max(candidates, default=(0, None, 0))
    return (
        ("similar", -negated_round, name, ratio)
        if ratio >= 0.3
        else ("none", None, None, None)
    )


def load_seasons_and_requests(data_dir):
    races_by_season = defaultdict(set)
    for race in sample(data_dir, "race_calendar").to_pylist():
        races_by_season[race["series_id"], race["season"]].add(
            (race["round_no"], race["event_name"])
        )
    return races_by_season, [
        r for r in sample(data_dir, "race_requests").to_pylist() if r["event_text"]
    ]


def generate_random_texts(seed, count, length_limit, alphabet="abé "):
    rng = random.Random(seed)
    return sorted(
        {
            "".join(rng.choices(alphabet, k=rng.randrange(length_limit)))
            for _ in range(count)
        }
    )


@settings(deadline=None, database=None)
@given(
    st.text("abá🏁", min_size=1, max_size=9),
    st.lists(st.text("abá🏁", max_size=9), max_size=8),
)
def test_pruning_preserves_best_match(text, names):
    candidates = [(similarity(name, text), name) for name in names]
    expected = max((pair for pair in candidates if pair[0] >= 0.3), default=None)
    assert list(find_most_similar([text], names, 0.3)) == [expected]


def test_fuzzy_resolution_matches_brute_force(spark, awkward_dir):
    races_by_season, requests = load_seasons_and_requests(awkward_dir)
    expected = [
        (
            r["request_id"],
            *match_by_brute_force(
                r["event_text"], races_by_season[r["series_id"], r["season"]]
            ),
        )
        for r in requests
    ]
    assert {row[1] for row in expected} == {"contains", "similar", "none"}
    resolved_df = lookups.resolve_event_fuzzy(spark, awkward_dir)
    assert values(
        resolved_df, "request_id method round_no event_name similarity"
    ) == sorted(expected)


def generate_misspelt_names(count, typos):
    """Return (texts, names) for synthetic names with shared suffixes.

    The texts are every tenth name with up to `typos` random edits.
    """
    rng = random.Random(count)
    alphabet = "abcdefghijklmnopqrstuvwxyz"
    locations = [
        "".join(rng.choices(alphabet, k=rng.randrange(6, 14))) for _ in range(count)
    ]
    names = sorted(
        {f"{location} {rng.choice(['Grand Prix', 'Cup'])}" for location in locations}
    )
    texts = set()
    for text in names[::10]:
        for pos in rng.sample(range(len(text)), rng.randint(1, typos)):
            text = (
                text[:pos]
                + rng.choice(["", "é", "zz", text[pos : pos + 1] * 2])
                + text[pos + 1 :]
            )
        texts.add(text)
    return sorted(texts), names


def matched(spark, texts, names, tile_rows):
    texts_df = make_df(spark, "season int, text string", "text", zip(texts))
    names_df = make_df(spark, "season int, name string", "name", zip(names))
    matches_df = find_best_matches(texts_df, names_df, ["season"], 0.3, tile_rows)
    return values(matches_df, "text similarity name compared")


def test_two_phase_matching_preserves_best_match(spark):
    texts, names = generate_misspelt_names(500, typos=6)
    names = sorted(
        {
            *names,
            *generate_random_texts(7, 200, 16),
            *(text[1:] + "x" for text in texts[::2]),
        }
    )
    texts = sorted(
        {*texts, *generate_random_texts(8, 40, 16)[1:], "Grnd Prx", "§", "a" * 500}
    )
    best_matches = [
        (text, *max((similarity(name, text), name) for name in names)) for text in texts
    ]
    actual = matched(spark, texts, names, tile_rows=64)
    assert [row[:3] for row in actual] == [row for row in best_matches if row[1] >= 0.3]


def test_misspelt_name_lookup_prunes_most_similar_looking_candidates(spark):
    texts, names = generate_misspelt_names(4000, typos=1)
    assert (
        sum(row[3] for row in matched(spark, texts, names, 256))
        < len(texts) * len(names) / 50
    )


def test_comparison_count_scales_with_texts_not_dissimilar_names(spark):
    """Replicate the season in disjoint alphabets, including texts that resemble no name."""
    texts, names = generate_misspelt_names(200, typos=6)

    def count_comparisons(num_copies):
        def replicate(words):
            offsets = range(0x4E00, 0x4E00 + 256 * num_copies, 256)
            return [
                "".join(chr(ord(c) + offset) for c in word)
                for word in words
                for offset in offsets
            ]

        query_texts = replicate([*texts, *(text[::-1] for text in texts)])
        return sum(row[3] for row in matched(spark, query_texts, replicate(names), 256))

    assert count_comparisons(40) < 2 * 4 * count_comparisons(10)


def test_required_literals_have_no_false_negatives_for_random_patterns(spark):
    rng = random.Random(5)
    tokens = (
        "a a b b ab c ? * + | . ^ $ {0} {2} (a|c) (b)? [ab] [|] \\| \\b (?!a)".split()
    )
    tokens += r"( ( ) ) (?: (?<=b) [^a] [a-c] []a] \x61 \w \1 {1,} {0,2} (?i) (ab|c+) \Qa|".split()
    patterns = {
        "".join(rng.choices(tokens, k=rng.randrange(1, 7))) for _ in range(6000)
    }
    name_col = F.explode(F.lit(generate_random_texts(6, 80, 7, "abc|")))
    patterns_df = make_df(spark, "pattern string", "pattern", zip(patterns))
    patterns_df = patterns_df.filter(is_valid_pattern(F.col("pattern"))).withColumn(
        "name", name_col
    )
    matches_df = patterns_df.filter(F.regexp_like("name", "pattern"))
    matches = values(
        matches_df.withColumn("required", required_literals_column(F.col("pattern"))),
        "name required",
    )
    assert all(
        any(literal in name for literal in required) for name, required in matches
    )
    assert sum("" not in required for _, required in matches) > 1000


def test_required_literals_handle_flags_ranges_and_backreferences_in_mixed_case(spark):
    rng = random.Random(7)
    tokens = r"a b A é \x42 [a-b] [A-Bé] [@-B] (a|B) (?<n>.) \1 \11 \k<n> ? * + {2} | ( ) )".split()
    tokens += "(?i) (?i) (?-i) (?si) (?s-i) (?i: (?-i: (?i:a) (?iu) (?)".split()
    patterns = {
        "".join(rng.choices(tokens, k=rng.randrange(1, 7))) for _ in range(6000)
    }
    patterns_df = make_df(spark, "pattern string", "pattern", zip(patterns))
    patterns_df = patterns_df.filter(is_valid_pattern(F.col("pattern")))
    candidates_df = patterns_df.withColumn(
        "name", F.explode(F.lit(generate_random_texts(8, 80, 7, "abABéÉ1")))
    )
    matches = values(
        candidates_df.filter(F.regexp_like("name", "pattern")), "pattern name"
    )
    required = {
        pattern: extract_required_literals(pattern) for pattern in dict(matches)
    }
    assert all(
        any(literal in name for literal in required[pattern])
        for pattern, name in matches
    )
    for syntax in ("(?i)", r"\1", "[a-b]"):
        assert (
            sum(
                syntax in pattern and "" not in literals
                for pattern, literals in required.items()
            )
            > 10
        )


@pytest.mark.parametrize(
    ("pattern", "required"),
    [
        (r"\bcup", ["cup"]),
        ("(grand) prix", ["grand prix"]),
        (
            "^gr[ae]y (cup|trophy)$",
            ["gray cup", "gray trophy", "grey cup", "grey trophy"],
        ),
        (r"harbou?r\s+\d+", ["harbor", "harbour"]),
        (r"(?!old)(?:st\. )+\x41", ["st. "]),
        ("(?s)grand(?m) (?d-i:prix)", ["grand prix"]),
        ("(?i)é 5k", ["é 5K", "é 5k"]),
        (r"(\w+) \1 cup", [" cup"]),
        (r"(?<n>o)\k<n>val", ["val"]),
        ("race [1-3x]", ["race 1", "race 2", "race 3", "race x"]),
        ("[a-z]cup", ["cup"]),
        *[
            (pattern, [""])
            for pattern in (r"\d+", "cup|.", "(cup)*", "(?x)c u p", "(?iu)k")
        ],
    ],
)
def test_extracts_required_literals_from_groups_classes_and_escapes(pattern, required):
    assert extract_required_literals(pattern) == required


@pytest.mark.parametrize("max_inline", [1, 64])
@pytest.mark.parametrize("has_default", [True, False])
def test_attach_circuit_uses_first_substring_match_by_priority(
    spark, max_inline, has_default
):
    circuit_rows = [
        (3, "Harbour", False),
        (1, "Des", False),
        (2, "Forest", has_default),
    ]
    names = ["HARBOUR Cup", "Harbour Desert Cup", "Island Cup"]
    enriched_df = circuits.attach_circuit(
        make_df(spark, "race_calendar", "round_no event_name", list(enumerate(names))),
        make_df(
            spark,
            "circuits",
            "priority circuit_key is_default",
            circuit_rows,
            corners=9,
        ),
        max_inline,
    )
    assert values(enriched_df, "round_no circuit_key circuit_matched corners") == [
        (0, "Harbour", True, 9),
        (1, "Des", True, 9),
        (2, "Forest", False, 9) if has_default else (2, None, False, None),
    ]


def test_overtaking_tier_requires_exact_first_word_match(spark):
    races_df = make_df(
        spark, "race_calendar", "event_name", zip([" Port Cup", "PORT Cup"])
    )
    tiers_df = make_df(
        spark, "overtaking_tiers", "first_word overtaking_tier", [("Port", 5)]
    )
    enriched_df = circuits.attach_overtaking(races_df, tiers_df)
    assert values(enriched_df, "overtaking_tier tier_matched") == [
        (3, False),
        (5, True),
    ]
