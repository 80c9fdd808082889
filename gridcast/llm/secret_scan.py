"""Credential detection, including multi-part credentials identified by proximity.

A random-looking string or a username is harmless on its own and far too common to report, but
together they form a login. Each *candidate* match therefore has a role, and a weak candidate is
reported only when an interval join finds its required roles nearby in the same scope.
"""

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gridcast.llm.arrays import to_record_batch
from gridcast.llm.words import text_chunks
from gridcast.llm.workspace import materialize


@dataclass(frozen=True)
class DetectionRule:
    """A regex for one kind of candidate. ``group`` selects the span; ``accepts`` filters matches."""

    name: str
    role: str
    strong: bool
    pattern: str
    group: int = 0
    accepts: Callable[[re.Match], bool] = bool


def _looks_random(match: re.Match) -> bool:
    value = match[0]
    has_all_classes = all(
        re.search(char_class, value) for char_class in ("[a-z]", "[A-Z]", "[0-9]")
    )
    return has_all_classes and len(set(value)) >= 12


_ASSIGNMENT = r"""["']? *[:=] *["']?"""
_VALUE = r"[A-Za-z0-9+/_.=-]"
_ACCOUNT = r"(user_?(name|id)?|login|(client|app|account|key)_?(id|name))"
_URL_LOGIN = r"://([^\s:/@]+):([^\s/@]+)@"

# Rules in priority order. A weak candidate that overlaps one from an earlier rule is dropped.
DETECTION_RULES = (
    DetectionRule(
        "assign",
        "secret",
        strong=True,
        pattern=rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT}({_VALUE}+)",
        accepts=lambda match: len(match[2]) >= 8,
    ),
    DetectionRule("access", "identifier", strong=True, pattern=r"AKIA[A-Z0-9]{12,}"),
    DetectionRule("hex", "secret", strong=True, pattern=r"[0-9a-f]{32,}"),
    DetectionRule("url_user", "identifier", strong=False, pattern=_URL_LOGIN, group=1),
    DetectionRule("url_password", "secret", strong=False, pattern=_URL_LOGIN, group=2),
    DetectionRule(
        "account",
        "identifier",
        strong=False,
        pattern=rf"(?i){_ACCOUNT}{_ASSIGNMENT}[\w.@-]{{3,}}",
    ),
    DetectionRule(
        "passcode",
        "secret",
        strong=False,
        pattern=rf"""(?i)(password|passwd|passphrase|pwd|secret){_ASSIGNMENT}[^\s"';]{{4,}}""",
    ),
    DetectionRule(
        "endpoint",
        "endpoint",
        strong=False,
        pattern=rf"(?i)(://([^\s/@]+@)?|(host|server|endpoint){_ASSIGNMENT})([\w-]+(\.[\w-]+)+(:\d+)?)",
        group=4,
    ),
    DetectionRule(
        "opaque",
        "secret",
        strong=False,
        pattern=r"[\w+/-]{20,}=*",
        accepts=_looks_random,
    ),
)

# The roles that must appear nearby for a weak candidate of each role to be reported.
REQUIRED_ROLES = {
    "identifier": ["secret"],
    "secret": ["identifier"],
    "endpoint": ["identifier", "secret"],
}

# A scope ends at a blank line or before a section header such as "[staging]".
SCOPE_BREAK = re.compile(r"\n(?=[ \t\r]*\n|\[[^\]\n]+\][ \t\r]*\n)")

_CANDIDATE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "scope": pa.int32(),
        "kind": pa.string(),
        "role": pa.string(),
        "strong": pa.bool_(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


def _scan_document(
    doc_id: int, text: str, rules: list[DetectionRule]
) -> Iterator[tuple]:
    scope_breaks = [match.start() for match in SCOPE_BREAK.finditer(text)]
    covered = np.zeros(len(text), bool)
    for rule in rules:
        for match in re.finditer(rule.pattern, text, re.ASCII):
            start, end = match.span(rule.group)
            if rule.accepts(match) and (rule.strong or not covered[start:end].any()):
                covered[start:end] = True
                scope = bisect_right(scope_breaks, start)
                yield doc_id, scope, rule.name, rule.role, rule.strong, start, end


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Prefilter texts with Arrow regex matching, then extract spans only for matching rules."""
    for chunk in text_chunks(batches, 16 << 20):
        texts = chunk["text"].fill_null("")
        matches = np.column_stack(
            [pc.match_substring_regex(texts, r.pattern) for r in DETECTION_RULES]
        )
        candidates = []
        for row in np.flatnonzero(matches.any(axis=1)):
            rules = [
                rule for rule, matched in zip(DETECTION_RULES, matches[row]) if matched
            ]
            candidates += _scan_document(
                chunk["doc_id"][row].as_py(), texts[row].as_py(), rules
            )
        yield to_record_batch(candidates, _CANDIDATE_SCHEMA)


def _confirm_weak_candidates(candidates: DataFrame, max_gap: int) -> DataFrame:
    """Return the weak candidates that have all required roles within ``max_gap`` characters.

    The join key includes a position bucket of ``max_gap`` characters, which bounds the number of
    candidates per key regardless of text or scope length.
    """

    def to_buckets(*positions: Column) -> Column:
        return F.explode(
            F.array_distinct(F.array(*[F.floor(pos / max_gap) for pos in positions]))
        )

    start, end = F.col("start"), F.col("end")
    weak = candidates.where("NOT strong")
    probes = weak.withColumn(
        "stretch", to_buckets(start - max_gap, start, end, end + max_gap)
    )
    neighbors = candidates.select(
        "doc_id",
        "scope",
        F.struct("role", "start", "end").alias("other"),
        to_buckets(start, end).alias("stretch"),
    )
    gap = F.greatest(F.col("other.start") - end, start - F.col("other.end"))
    required_roles = F.create_map(
        *[F.lit(item) for entry in REQUIRED_ROLES.items() for item in entry]
    )
    return (
        probes.join(neighbors, ["doc_id", "scope", "stretch"])
        .where(gap.between(0, max_gap) & (F.col("other.role") != F.col("role")))
        .groupBy(*candidates.columns)
        .agg(F.collect_set("other.role").alias("nearby"))
        .where(F.size(F.array_except(required_roles[F.col("role")], "nearby")) == 0)
        .drop("nearby")
    )


def find_secrets(docs: DataFrame, max_gap: int = 300) -> DataFrame:
    """Scan documents for credentials and return one row per finding.

    The columns are ``doc_id``, ``scope``, ``kind``, ``role``, ``strong``, ``start`` and ``end``.
    Positions are zero-based code point offsets with an exclusive end; secret values are never
    stored. Strong candidates are always reported, as leftmost non-overlapping matches per rule.

    Null or empty texts, null ids and empty input produce no rows. Texts are never truncated.
    Identical findings from duplicate rows are deduplicated. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").where(
        "doc_id IS NOT NULL"
    )
    matches = texts.mapInArrow(_scan_batches, from_arrow_schema(_CANDIDATE_SCHEMA))
    candidates = materialize(matches.distinct(), "secret-parts")
    return candidates.where("strong").unionByName(
        _confirm_weak_candidates(candidates, max_gap)
    )
