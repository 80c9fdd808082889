"""Parse CSV and JSON documents stored in a string column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quote is special only at the start of a field. All quantifiers are possessive to avoid
# backtracking and stack overflows on long fields.
_QUOTED = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED}"?)?+[^,\r\n]*+'
_LINE = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"
_BYTE_ORDER_MARK = "\\A\ufeff"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def once(expr: Column) -> Column:
    """Evaluate an expression once per row. Must be a top-level column in a select.

    Predicate pushdown inlines a plain expression into every pushed filter, which would parse a
    document repeatedly. Wrapping it in a generator acts as an optimisation barrier.
    """
    return F.explode(F.array(expr))


def split_csv_lines(text: Column | str) -> Column:
    """Split a CSV document into non-empty lines, preserving line breaks in quoted fields."""
    return F.regexp_extract_all(
        F.regexp_replace(text, _BYTE_ORDER_MARK, ""), F.lit(_LINE), 0
    )


def split_csv_fields(line: Column) -> Column:
    """Split a CSV line into fields, keeping quotes. Unlike ``from_csv``, this needs no schema."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD})"), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def csv_value(field: Column) -> Column:
    """Unquote a CSV field and unescape its doubled quotes."""
    stripped = F.regexp_replace(field, rf'\A"({_QUOTED})"?', "$1")
    unescaped = F.replace(stripped, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def parse_json_strict(text: Column | str, schema: str) -> Column:
    """Parse a JSON document, returning null unless the entire input is well-formed.

    ``from_json`` alone ignores trailing content and returns partial results for truncated input.
    A sentinel field appended to the input is parsed only if neither occurs, or if the input
    continues with extra fields. The single-element array check rejects that last case.
    """
    is_single_value = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    wrapped_json = F.concat(F.lit('{"document":'), text, F.lit(',"complete":true}'))
    wrapper_schema = f"document {schema}, complete boolean"
    parsed = F.from_json(
        F.when(is_single_value, wrapped_json), wrapper_schema, _STRICT_JSON
    )
    return F.transform(F.array(parsed), lambda x: F.when(x["complete"], x["document"]))[
        0
    ]


def cast_variant_strict(value: Column, sql_type: str) -> Column:
    """Cast a variant to ``bigint`` or ``boolean`` without coercion; a string like "3" gives null."""
    return F.when(
        F.schema_of_variant(value) == sql_type.upper(), value.try_cast(sql_type)
    )
