"""Test format-preserving pseudonymization. All PII and keys in this module are synthetic."""

import hashlib
import ipaddress
import random
import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from gridcast.llm import queries
from gridcast.llm.pseudonyms import (
    FORMATS,
    ROUNDS,
    feistel,
    pseudonymize,
    pseudonymize_text,
)
from tests.helpers import values
from tests.llm.corpus import documents

KEY = "a key for tests"
CARDS = [
    "4111111111111111",
    "4111 1111 1111 1111",
    "5500-0000-0000-0004",
    "3400 000000 00009",
]
DATES = {"1984-02-29": "%Y-%m-%d", "29.02.1984": "%d.%m.%Y", "02/29/1984": "%m/%d/%Y"}
PHONES = ["+1 (202) 555-0142", "202-555-0142", "+44 20 7946 0958"]
IBANS = [
    "DE89370400440532013000",
    "DE89 3704 0044 0532 0130 00",
    "GB82WEST12345698765432",
]
EMAILS = ["jo.doe+7@mail.example.com", "JO.DOE+7@MAIL.EXAMPLE.COM"]
OTHERS = [
    "1900-01-01",
    "2099-12-31",
    "192.0.2.1",
    "0.0.0.0",
    "665-01-0001",
    "667-99-9999",
]
VALID = [*CARDS, *DATES, *PHONES, *IBANS, *EMAILS, *OTHERS]
INVALID = """4111111111111112 2023-02-29 1899-12-31 13/13/2020 256.1.1.1 1.2.3.4.5 666-12-3456
    123-00-4567 DE88370400440532013000 x4111111111111111 3.4111111111111111 12345 a@b 4.0""".split()


def is_luhn_valid(number):
    weighted_digits = [
        int(digit) * (1 + pos % 2) for pos, digit in enumerate(number[::-1])
    ]
    return sum(sum(divmod(value, 10)) for value in weighted_digits) % 10 == 0


def extract_digits(text):
    return re.sub(r"\D", "", text)


def layout(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


@pytest.fixture(scope="module")
def new(spark):
    texts = VALID + INVALID
    pseudonymized_rows = values(
        pseudonymize(documents(spark, enumerate(texts)), KEY), "doc_id text"
    )
    return {texts[doc_id]: text for doc_id, text in pseudonymized_rows}


def test_replaces_only_valid_values_and_preserves_format(new):
    assert [value for value in new if new[value] == value] == INVALID
    assert all(
        layout(new[value]) == layout(value)
        for value in VALID
        if value not in OTHERS[2:4]
    )


def test_pseudonyms_pass_format_validation(new):
    assert all(
        is_luhn_valid(extract_digits(new[card])) and new[card][0] == card[0]
        for card in CARDS
    )
    for iban in (new[value].replace(" ", "") for value in IBANS):
        assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    assert all(
        1900 <= date.fromisoformat(new[date_str]).year <= 2099
        for date_str in OTHERS[:2]
    )
    assert all(
        ipaddress.ip_address(new[address]).version == 4 for address in OTHERS[2:4]
    )
    assert new[PHONES[2]].startswith("+44 ") and new[EMAILS[0]].endswith(
        "@mail.example.com"
    )


def test_pseudonyms_are_consistent_across_formats(new):
    assert (
        len({datetime.strptime(new[date_str], fmt) for date_str, fmt in DATES.items()})
        == 1
    )
    for first, second, *_ in (CARDS, IBANS, PHONES):
        assert extract_digits(new[first]).endswith(extract_digits(new[second]))
    assert new[EMAILS[0]].upper() == new[EMAILS[1]]


def test_preserves_edge_case_rows_and_surrounding_text(spark, new):
    def build_text(transform):
        return (
            "🙂 "
            + ", $1\\ é ".join(map(transform, VALID + INVALID))
            + f". At {transform('1984-02-29')}T10:00."
        )

    long_text = "lorem 1 ipsum " * 100_000
    rows = [
        (1, build_text(str)),
        (1, build_text(str)),
        (2, None),
        (3, ""),
        (None, long_text + CARDS[0]),
    ]
    docs_df = documents(spark, rows).withColumn("n_pseudonyms", F.lit("mine"))
    pseudonymized_df = pseudonymize(docs_df, KEY)
    assert pseudonymized_df.columns == docs_df.columns
    assert values(pseudonymized_df, "doc_id text n_pseudonyms row") == [
        *[(1, build_text(new.get), len(VALID) + 1, "mine")] * 2,
        (2, None, 0, "mine"),
        (3, "", 0, "mine"),
        (None, long_text + new[CARDS[0]], 1, "mine"),
    ]
    for key, should_restore in ((KEY, True), ("another key", False)):
        restored_df = pseudonymized_df.withColumn(
            "text", pseudonymize_text(F.col("text"), key, restore=True)
        )
        assert (values(restored_df, "doc_id text") == rows) == should_restore


def changed(spark, texts, restore=False):
    docs_df = documents(spark, enumerate(texts))
    result_df = docs_df.withColumn(
        "text", pseudonymize_text(docs_df["text"], KEY, restore)
    )
    return [text for _, text in values(result_df, "doc_id text")]


def test_adjacent_text_does_not_affect_detection_or_pseudonym(spark):
    cases = [
        ("2024 {}", CARDS[1]),
        ("7002 {} 0001", CARDS[1]),
        ("{0} {0}", CARDS[1]),
        ("{} BANK", "BE68 5390 0754 7034"),
        ("{} 12 euro", "BE68 5390 0754 7034"),
        ("{} 24 hours", PHONES[2]),
        ("{} 24 hours", "+45 32 12 34 56"),
        ("联系{}", "josé@example.com"),
        ("({})", "Пётр.Ω@пример.example"),
    ]
    texts = [template.format(value) for template, value in cases]
    standalone = changed(spark, [value for _, value in cases])
    assert not set(standalone) & {value for _, value in cases}
    assert re.fullmatch("[a-z]{3}[à-ö]@example.com", standalone[-2])
    in_context = changed(spark, texts)
    assert in_context == [
        template.format(value) for (template, _), value in zip(cases, standalone)
    ]
    assert changed(spark, in_context, restore=True) == texts


def test_unpadded_dates_map_consistently_and_remain_unpadded(spark):
    iso, slashed, dotted = changed(spark, ["1984-02-09", "2/9/1984", "9.2.1984"])
    parsed_date = date.fromisoformat(iso)
    assert slashed == f"{parsed_date.month}/{parsed_date.day}/{parsed_date.year}"
    assert dotted == f"{parsed_date.day}.{parsed_date.month}.{parsed_date.year}"


def test_matches_brute_force_scanner_on_random_texts(spark):
    rng = random.Random(1)
    fragments = [*VALID, *INVALID, "BANK", "euro"]
    fragments += [str(rng.randrange(3000, 9999)) for _ in range(30)]
    texts = [" ".join(rng.choices(fragments, k=12)) for _ in range(150)]

    def find_longest_matches(text):
        starts = [
            boundary.start()
            for boundary in re.finditer(r"(?<![A-Za-z0-9])(?<!\d\.)", text)
        ]
        patterns = [
            re.compile(rf"(?:{fmt.pattern})(?![A-Za-z0-9]|\.\d)") for fmt in FORMATS
        ]
        matches_by_start = {
            pos: [m[0] for pattern in patterns if (m := pattern.match(text, pos))]
            for pos in starts
        }
        return {
            pos: max(matches, key=len)
            for pos, matches in matches_by_start.items()
            if matches
        }

    candidates = list(
        {
            candidate
            for text in texts
            for candidate in find_longest_matches(text).values()
        }
    )
    standalone_df = pseudonymize(documents(spark, enumerate(candidates)), KEY).filter(
        "n_pseudonyms = 1"
    )
    pseudonyms = {
        candidates[doc_id]: text
        for doc_id, text in values(standalone_df, "doc_id text")
    }

    def scan_and_replace(text):
        output, end = "", 0
        for start, candidate in find_longest_matches(text).items():
            if start >= end and candidate in pseudonyms:
                output = output + text[end:start] + pseudonyms[candidate]
                end = start + len(candidate)
        return output + text[end:]

    assert changed(spark, texts) == list(map(scan_and_replace, texts))


def test_feistel_is_a_permutation_and_matches_python_reference(spark):
    radices = [3, 10, 7]

    def reference_feistel(state):
        for round_idx in range(ROUNDS):
            fixed_half = state[1 - round_idx % 2 :: 2]
            for pos in range(round_idx % 2, 3, 2):
                message = ":".join(map(str, [KEY, 3, round_idx, pos, *fixed_half]))
                offset = int(hashlib.sha256(message.encode()).hexdigest()[:15], 16)
                state[pos] = (state[pos] + offset) % radices[pos]
        return state

    input_df = spark.range(210).select(
        F.array(*[F.col("id") % radix for radix in radices]).alias("old")
    )
    rows = values(
        input_df.withColumn("new", feistel(F.col("old"), F.lit(radices), F.lit(KEY))),
        "old new",
    )
    assert sorted(ciphertext for _, ciphertext in rows) == [
        plaintext for plaintext, _ in rows
    ]
    assert all(
        reference_feistel(plaintext) == ciphertext for plaintext, ciphertext in rows
    )


def test_sample_round_trips_without_python_udfs_or_shuffle(spark, sample_dir):
    pseudonymized_df = queries.pseudonymous_documents(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Exchange",
        pseudonymized_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert pseudonymized_df.filter("n_pseudonyms > 0").count() > 10
    restored_df = pseudonymized_df.withColumn(
        "text", pseudonymize_text(F.col("text"), queries.PUBLIC_DEMO_KEY, True)
    )
    original_df = queries.read_corpus_table(spark, sample_dir, "documents")
    assert values(restored_df, "doc_id text") == values(original_df, "doc_id text")
