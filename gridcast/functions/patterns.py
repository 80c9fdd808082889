"""Extract required literals from Java regular expressions for index lookups (Cox, 2012)."""

import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# A subexpression is expanded into literals only if it matches at most this many strings.
_MAX_EXPANSIONS = 16
_MAX_NESTING = 50

# Supported syntax. Patterns using anything else, such as comments, have no required literals.
_TOKEN = re.compile(
    r"""(?P<literal> [^\\\[(){|?*+.^$] | \\[^A-Za-z0-9] )
      | (?P<code> \\x[0-9a-fA-F]{2} | \\u[0-9a-cA-CeEfF][0-9a-fA-F]{3} )
      | (?P<boundary> [\^$] | \\[bBAzZG] )
      | (?P<members> \[ (?: [^\[\]\\^&-] (?: -[^\[\]\\^&-] )? )+ \] )
      | (?P<reference> \\[1-9][0-9]* | \\k<\w+> )
      | (?P<flags> \(\?[dims-]*\) )
      | (?P<any> \. | \\[dDsSwWhHvVRXtnrfae] | \\[pP]\{\w+\} | \[\^?+ (?:[^\[\]\\]|\\[^Qc])+ \] )
      | (?P<look> \(\?<?[=!] )
      | (?P<group> \( (?: \?[dims-]*: | \?> | \?<\w+> | (?!\?) ) )
      | (?P<close> \) )
      | (?P<otherwise> \| )
      | (?P<repeat> (?: [?*+] | \{[0-9]+(?:,[0-9]*)?\} ) [?+]? )
      | (?P<unknown> . )""",
    re.VERBOSE | re.DOTALL,
)
_CHAR_CLASS_MEMBER = re.compile(r"(.)(?:-(.))?", re.DOTALL)
_IGNORE_CASE_FLAG = re.compile(r"\(\?[dms]*i")

LiteralSet = frozenset[str]
_EMPTY_LITERAL: LiteralSet = frozenset([""])


class _LiteralInfo(NamedTuple):
    """Required literals: every match contains one of ``texts``, or equals one if ``spelt``."""

    texts: LiteralSet = _EMPTY_LITERAL
    spelt: bool = False


class _Token(NamedTuple):
    """A regex token. ``letters`` holds the characters it matches, if few enough to enumerate."""

    kind: str
    text: str
    letters: LiteralSet


def _token_characters(kind: str, text: str) -> LiteralSet:
    match kind:
        case "literal":
            return frozenset(text[-1])
        case "code":
            return frozenset(chr(int(text[2:], 16)))
        case "members":
            members = _CHAR_CLASS_MEMBER.findall(text[1:-1])
            spans = [range(ord(low), ord(high or low) + 1) for low, high in members]
            if all(len(span) <= _MAX_EXPANSIONS for span in spans):
                return frozenset(chr(code) for span in spans for code in span)
    return frozenset()


def _tokenize(pattern: str) -> Iterator[_Token]:
    """Tokenise a pattern. An ignore-case flag anywhere expands all ASCII letters to both cases."""
    ignore_case = _IGNORE_CASE_FLAG.search(pattern)
    for token_match in _TOKEN.finditer(pattern):
        chars = _token_characters(token_match.lastgroup, token_match[0])
        case_variants = {
            char.swapcase() for char in chars if ignore_case and char.isascii()
        }
        yield _Token(token_match.lastgroup, token_match[0], chars | case_variants)


def _parse_alternation(tokens: deque[_Token]) -> _LiteralInfo:
    """Parse alternatives up to the end of the current group."""
    branches = [_parse_sequence(tokens)]
    while tokens and tokens.popleft().kind == "otherwise":
        branches.append(_parse_sequence(tokens))
    literals = frozenset().union(*(branch.texts for branch in branches))
    return _LiteralInfo(literals, all(branch.spelt for branch in branches))


def _parse_sequence(tokens: deque[_Token]) -> _LiteralInfo:
    """Concatenate adjacent exact atoms into runs and pick the most selective (longest literals)."""
    runs = [_EMPTY_LITERAL]
    while tokens and tokens[0].kind not in ("otherwise", "close"):
        atom = _parse_atom(tokens)
        while tokens and tokens[0].kind == "repeat":
            atom = _apply_quantifier(atom, tokens.popleft().text)
        if atom.spelt and len(runs[-1]) * len(atom.texts) <= _MAX_EXPANSIONS:
            runs[-1] = frozenset(
                prefix + suffix for prefix in runs[-1] for suffix in atom.texts
            )
        else:
            runs += [atom.texts] if atom.spelt else [atom.texts, _EMPTY_LITERAL]
    return _LiteralInfo(
        max(runs, key=lambda run: (min(map(len, run)), -len(run))), len(runs) == 1
    )


def _parse_atom(tokens: deque[_Token]) -> _LiteralInfo:
    token = tokens.popleft()
    if token.letters:
        return _LiteralInfo(token.letters, True)
    if token.kind == "group":
        return _parse_alternation(tokens)
    if token.kind == "look":
        _parse_alternation(tokens)
    return _LiteralInfo(spelt=token.kind in ("look", "boundary", "flags"))


def _apply_quantifier(atom: _LiteralInfo, quantifier: str) -> _LiteralInfo:
    if quantifier.startswith("?") and atom.spelt:
        return _LiteralInfo(atom.texts | _EMPTY_LITERAL, True)
    return (
        _LiteralInfo()
        if re.match(r"[?*]|\{0+[,}]", quantifier)
        else _LiteralInfo(atom.texts)
    )


def extract_required_literals(pattern: str) -> list[str]:
    """Return literals such that every match of a valid pattern contains one; ``[""]`` if unknown."""
    tokens = deque(_tokenize(pattern))
    if pattern.count("(") > _MAX_NESTING or any(
        token.kind == "unknown" for token in tokens
    ):
        return [""]
    literals = _parse_alternation(tokens).texts
    return [""] if "" in literals else sorted(literals)


def required_literals_column(pattern: Column) -> Column:
    """Apply :func:`extract_required_literals` to a column of patterns."""

    @F.arrow_udf("array<string>")
    def extract_literals(patterns: pa.Array) -> pa.Array:
        literals = [
            extract_required_literals(regex or "") for regex in patterns.to_pylist()
        ]
        return pa.array(literals, pa.list_(pa.string()))

    return extract_literals(pattern)


def is_valid_pattern(pattern: Column) -> Column:
    """Check whether a pattern compiles as a Java regex. Matching an invalid one fails the job."""
    return F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern
    ).isNotNull()
