"""Keyed, format-preserving pseudonymization of PII using only native Spark expressions.

Each format parses a valid value into a list of *symbols*, each below its own radix. A Feistel
network permutes the set of such lists under a secret key, and the format renders the new symbols in
the original layout. Card numbers and dates therefore stay valid, equal values get equal pseudonyms
across documents, distinct values never collide, and the mapping is reversible with the key.
"""

import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.expressions import let

ROUNDS = 10
FIRST_DATE = "1900-01-01"
# Factors of 73,049, the number of days in the years 1900 to 2099.
DATE_RADICES = (17, 4297)

# Inclusive character ranges within which the local part of an email address is permuted.
ALPHABETS = (
    "09",
    "AZ",
    "az",
    "ÀÖ",
    "Øß",
    "àö",
    "øÿ",
    "Āſ",
    "ΑΡ",
    "ΣΩ",
    "άώ",
    "ЀЯ",
    "аџ",
)

# Country codes by IBAN length, from the IBAN registry.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}


def _extract_all(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the matches of ``pattern`` with ``replacements``, in order."""
    parts = F.zip_with(
        F.split(text, pattern),
        replacements,
        lambda gap, repl: F.concat_ws("", gap, repl),
    )
    return F.array_join(parts, "")


def _extract_digits(text: Column) -> Column:
    return _extract_all(text, "[0-9]").cast("array<int>")


def _decimal_radices(symbols: Column) -> Column:
    return F.array_repeat(F.lit(10), F.size(symbols))


@dataclass(frozen=True)
class PiiFormat:
    """Base class for PII formats. Subclasses convert values to and from symbols."""

    name: str
    pattern: str

    def valid(self, value: Column) -> Column:
        """Check whether a pattern match is a valid value. Invalid matches are left unchanged."""
        return F.lit(True)

    def symbols(self, value: Column) -> Column:
        """Extract the symbols to permute, regardless of the value's formatting."""
        raise NotImplementedError

    def radices(self, value: Column) -> Column:
        """Return the number of possible values for each symbol."""
        return _decimal_radices(self.symbols(value))

    def write(self, value: Column, symbols: Column) -> Column:
        """Render ``symbols`` in the format of the original value."""
        raise NotImplementedError


class Card(PiiFormat):
    """A Luhn-valid card number. Preserves the first two digits and recomputes the check digit."""

    @staticmethod
    def _check_digit(payload: Column) -> Column:
        doubled = F.transform(F.reverse(payload), lambda digit, i: digit * (2 - i % 2))
        digit_sums = F.transform(doubled, lambda n: F.when(n > 9, n - 9).otherwise(n))
        return F.pmod(
            F.aggregate(digit_sums, F.lit(0), lambda acc, n: acc - n), F.lit(10)
        )

    def valid(self, value: Column) -> Column:
        digits = _extract_digits(value)
        return self._check_digit(
            F.slice(digits, 1, F.size(digits) - 1)
        ) == F.element_at(digits, -1)

    def symbols(self, value: Column) -> Column:
        return _extract_digits(F.substr(value, F.lit(3), F.length(value) - 3))

    def write(self, value: Column, symbols: Column) -> Column:
        payload = F.concat(F.slice(_extract_digits(value), 1, 2), symbols)
        return _replace_matches(
            value, "[0-9]", F.array_append(payload, self._check_digit(payload))
        )


class Iban(PiiFormat):
    """An IBAN with a valid mod-97 checksum. Preserves letters and recomputes the check digits."""

    @staticmethod
    def _check(value: Column) -> Column:
        rotated = F.concat(
            F.substr(value, F.lit(5)), F.substring(value, 1, 2), F.lit("00")
        )
        numbers = F.transform(
            _extract_all(rotated, "[A-Z0-9]"), lambda c: F.conv(c, 36, 10)
        )
        digits = _extract_digits(F.array_join(numbers, ""))
        remainder = F.aggregate(
            digits, F.lit(0), lambda acc, digit: (acc * 10 + digit) % 97
        )
        return F.format_string("%02d", 98 - remainder)

    def valid(self, value: Column) -> Column:
        return self._check(value) == F.substring(value, 3, 2)

    def symbols(self, value: Column) -> Column:
        return _extract_digits(F.substr(value, F.lit(5)))

    def write(self, value: Column, symbols: Column) -> Column:
        without_checksum = _replace_matches(
            value, "[0-9]", F.concat(F.lit([0, 0]), symbols)
        )
        return let(without_checksum, lambda iban: F.overlay(iban, self._check(iban), 3))


class Phone(PiiFormat):
    """A phone number. Preserves the one- or two-digit region prefix after a leading plus sign."""

    @staticmethod
    def _region(value: Column) -> Column:
        return F.regexp_extract(value, r"^\+([17]|\d\D?\d)", 0)

    def symbols(self, value: Column) -> Column:
        return _extract_digits(F.substr(value, F.length(self._region(value)) + 1))

    def write(self, value: Column, symbols: Column) -> Column:
        return _replace_matches(
            value, "[0-9]", F.concat(_extract_digits(self._region(value)), symbols)
        )


class SocialSecurity(PiiFormat):
    """A US social security number: no part is zero, and the area is below 900 and not 666."""

    def valid(self, value: Column) -> Column:
        return ~value.rlike("^(000|666|9)|-00-|-0000$")

    def symbols(self, value: Column) -> Column:
        area, group, serial = (
            F.split(value, "-")[part].cast("int") for part in range(3)
        )
        return F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def radices(self, value: Column) -> Column:
        return F.lit([898, 99, 9999])

    def write(self, value: Column, symbols: Column) -> Column:
        area = symbols[0] + 1 + (symbols[0] >= 665).cast("int")
        return F.format_string("%03d-%02d-%04d", area, symbols[1] + 1, symbols[2] + 1)


class Ipv4Address(PiiFormat):
    """An IPv4 address."""

    def valid(self, value: Column) -> Column:
        return F.array_max(self.symbols(value)) < 256

    def symbols(self, value: Column) -> Column:
        return F.split(value, r"\.").cast("array<int>")

    def radices(self, value: Column) -> Column:
        return F.lit([256] * 4)

    def write(self, value: Column, symbols: Column) -> Column:
        return F.array_join(symbols.cast("array<string>"), ".")


class Date(PiiFormat):
    """A date from 1900 to 2099, formatted as 1999-12-31, 31.12.1999 or 12/31/1999.

    The last two formats allow an unpadded day and month, in which case the output is also unpadded.
    """

    @staticmethod
    def _day(value: Column) -> Column:
        iso = F.regexp_replace(value, r"(..?)\.(..?)\.(....)", "$3-$2-$1")
        iso = F.regexp_replace(iso, "(..?)/(..?)/(....)", "$3-$1-$2")
        return F.datediff(iso.try_cast("date"), F.lit(FIRST_DATE))

    def valid(self, value: Column) -> Column:
        return self._day(value).between(0, operator.mul(*DATE_RADICES) - 1)

    def symbols(self, value: Column) -> Column:
        radix = DATE_RADICES[1]
        return let(
            self._day(value),
            lambda day: F.array((day / radix).cast("int"), day % radix),
        )

    def radices(self, value: Column) -> Column:
        return F.lit(list(DATE_RADICES))

    def write(self, value: Column, symbols: Column) -> Column:
        date = F.date_add(F.lit(FIRST_DATE), symbols[0] * DATE_RADICES[1] + symbols[1])
        template = F.when(value.contains("."), "$3.$2.$1").when(
            value.contains("/"), "$2/$3/$1"
        )
        unpadded = F.when(value.rlike(r"\b\d\b"), r"(....)-0?(\d+)-0?(\d+)")
        pattern = unpadded.otherwise("(....)-(..)-(..)")
        return F.regexp_replace(date.cast("string"), pattern, template.otherwise("$0"))


_LETTERS = "".join(f"{first}-{last}" for first, last in ALPHABETS)


class Email(PiiFormat):
    """An email address. Each letter or digit in the local part is replaced within its alphabet."""

    @staticmethod
    def _characters(value: Column) -> Column:
        return _extract_all(F.substring_index(value, "@", 1), f"[{_LETTERS}]")

    @staticmethod
    def _end_of_alphabet(char: Column, end: int) -> Column:
        """Return the first (``end=0``) or last (``end=1``) code point of ``char``'s alphabet."""
        return F.coalesce(
            *[F.when(char <= bounds[1], ord(bounds[end])) for bounds in ALPHABETS]
        )

    def symbols(self, value: Column) -> Column:
        chars = self._characters(value)
        return F.transform(
            chars, lambda char: F.ascii(char) - self._end_of_alphabet(char, 0)
        )

    def radices(self, value: Column) -> Column:
        def alphabet_size(char: Column) -> Column:
            return self._end_of_alphabet(char, 1) - self._end_of_alphabet(char, 0) + 1

        return F.transform(self._characters(value), alphabet_size)

    def write(self, value: Column, symbols: Column) -> Column:
        def replace_char(char: Column, symbol: Column) -> Column:
            hex_code = F.format_string("%04x", self._end_of_alphabet(char, 0) + symbol)
            return F.decode(F.unhex(hex_code), "UTF-16BE")

        replacements = F.zip_with(self._characters(value), symbols, replace_char)
        local_part = _replace_matches(
            F.substring_index(value, "@", 1), f"[{_LETTERS}]", replacements
        )
        return F.concat_ws("@", local_part, F.substring_index(value, "@", -1))


def _iban_pattern() -> str:
    """Build a regex for IBANs, compact or in groups of four up to the country's length if known."""

    def grouped_regex(countries: str, length: int) -> str:
        groups, remainder = divmod(length - 4, 4)
        tail = f" [A-Z0-9]{{{remainder}}}" if remainder else ""
        return rf"(?:{countries.replace(' ', '|')})\d\d(?: [A-Z0-9]{{4}}){{{groups}}}{tail}"

    known = "|".join(
        grouped_regex(countries, length) for length, countries in IBAN_LENGTHS.items()
    )
    fallback = r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)"
    return rf"(?=[A-Z]{{2}}\d\d)(?:{known}|{fallback})"


EMAIL = Email(
    "email", rf"[{_LETTERS}_.%+-]{{1,64}}+@[{_LETTERS}-]++(?:\.[{_LETTERS}-]++){{1,8}}"
)
NUMBER_FORMATS = (
    Date("date", r"\d{4}-\d\d-\d\d|\d\d?\.\d\d?\.\d{4}|\d\d?/\d\d?/\d{4}"),
    # Skip a leading group that is not an issuer prefix, such as a year, if four more groups follow.
    # Hyphens take precedence over spaces when grouping digits.
    Card(
        "card",
        r"\d{14,19}|4\d{12}|\d{4}[ -]\d{6}[ -]\d{4,5}"
        r"|(?!(?:[017]\d|2[0189])\d\d(?:[ -]\d{4}){4})"
        r"(?:\d{4}(?:-\d{4}){3}|(?<!\d{4}-)\d{4}(?:[ -]\d{4}){3}(?!-\d{4}))",
    ),
    SocialSecurity("ssn", r"\d{3}-\d\d-\d{4}"),
    Ipv4Address("ipv4", r"(?:0|[1-9]\d{0,2})(?:\.(?:0|[1-9]\d{0,2})){3}"),
    # International numbers end at the first space after 11 digits; +45, +47 and +65 have only 10.
    Phone(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+(?:45|47|65)(?:[ -]?\d){8}|\+[1-9](?:[ -]?\d){7,10}(?:-?\d){0,4}",
    ),
    Iban("iban", _iban_pattern()),
)
FORMATS = (EMAIL, *NUMBER_FORMATS)

# A number matches only when it is not part of a longer word or number; a time may follow a date.
# A zero-width lookahead captures each candidate in group 1, so candidates can overlap.
_ANY_NUMBER = "|".join(fmt.pattern for fmt in NUMBER_FORMATS)
CANDIDATE_PATTERN = (
    rf"(?<![A-Za-z0-9])(?=((?<![{_LETTERS}])(?=[^ @]{{1,64}}+@){EMAIL.pattern}"
    rf"|(?=[0-9A-Z+(])(?<!\d\.)(?:{_ANY_NUMBER})(?:(?=T\d\d)|(?![A-Za-z0-9]|\.\d))))"
)


def feistel(
    symbols: Column, radices: Column, key: Column, backward: bool = False
) -> Column:
    """Apply a keyed Feistel permutation to mixed-radix symbols, or its inverse if ``backward``.

    The symbols at even and odd indices form the two halves. Each round shifts one half by the
    SHA-256 of the key and the other half, so the inverse can recompute the same shift.
    """
    order, shift = (reversed, operator.sub) if backward else (iter, operator.add)

    def apply_round(state: Column, round_idx: Column) -> Column:
        fixed_half = F.filter(state, lambda _, i: (i + round_idx) % 2 == 1).cast(
            "array<string>"
        )

        def shift_symbol(symbol: Column, i: Column) -> Column:
            digest = F.sha2(
                F.concat_ws(":", key, F.size(state), round_idx, i, fixed_half), 256
            )
            offset = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
            shifted = F.pmod(shift(symbol, offset), radices[i]).cast("int")
            return F.when((i + round_idx) % 2 == 0, shifted).otherwise(symbol)

        return F.transform(state, shift_symbol)

    return F.aggregate(
        F.lit(list(order(range(ROUNDS)))), symbols.cast("array<int>"), apply_round
    )


def _pseudonymize_value(value: Column, key: str, backward: bool) -> Column:
    """Return the pseudonym for a candidate, or null if it is not valid in any format."""

    def parse(fmt: PiiFormat) -> Column:
        parsed = F.struct(
            F.lit(fmt.name).alias("kind"),
            fmt.symbols(value).alias("symbols"),
            fmt.radices(value).alias("radices"),
        )
        return F.when(
            value.rlike(f"^(?:{fmt.pattern})$"), F.when(fmt.valid(value), parsed)
        )

    def permute_and_format(parsed: Column) -> Column:
        subkey = F.sha2(F.concat_ws(":", parsed["kind"], F.lit(key)), 256)
        permuted = let(
            subkey, lambda k: feistel(parsed["symbols"], parsed["radices"], k, backward)
        )
        return let(
            permuted,
            lambda symbols: F.coalesce(
                *[
                    F.when(parsed["kind"] == fmt.name, fmt.write(value, symbols))
                    for fmt in FORMATS
                ]
            ),
        )

    return let(F.coalesce(*map(parse, FORMATS)), permute_and_format)


def _replace_pii(text: Column, key: str, backward: bool) -> Column:
    """Return a struct of the new ``text`` and replacement ``count``, or null if no candidates."""
    if not key:
        raise ValueError("Pseudonyms need a key.")

    def make_state(segments: Column, covered: Column, count: Column) -> Column:
        return F.struct(
            segments.alias("pieces"), covered.alias("covered"), count.alias("count")
        )

    def process_candidate(acc: Column, match: Column) -> Column:
        """Process the next candidate, skipping it if it starts inside a replaced value."""

        def append_segment(pseudonym: Column) -> Column:
            covered = F.when(pseudonym.isNull(), acc["covered"]).otherwise(
                F.length(match["value"])
            )
            segment = F.concat_ws("", pseudonym, F.substr(match["piece"], covered + 1))
            return make_state(
                F.array_append(acc["pieces"], segment),
                F.greatest(covered - F.length(match["piece"]), F.lit(0)),
                acc["count"] + pseudonym.isNotNull().cast("int"),
            )

        no_overlap = acc["covered"] == 0
        return let(
            F.when(no_overlap, _pseudonymize_value(match["value"], key, backward)),
            append_segment,
        )

    def finalize(acc: Column) -> Column:
        new_text = F.substr(F.array_join(acc["pieces"], ""), F.lit(2))
        return F.struct(new_text.alias("text"), acc["count"].alias("count"))

    def replace_all(values: Column, segments: Column) -> Column:
        tail = F.slice(segments, 2, F.size(values))
        matches = F.zip_with(
            values, tail, lambda a, b: F.struct(a.alias("value"), b.alias("piece"))
        )
        initial = make_state(F.array(F.get(segments, 0)), F.lit(0), F.lit(0))
        return F.aggregate(matches, initial, process_candidate, finalize)

    def replace_if_present(values: Column) -> Column:
        # Prepend a space so that a candidate at offset 0 also has a preceding segment.
        segments = F.split(F.concat(F.lit(" "), text), CANDIDATE_PATTERN)
        return F.when(
            F.array_size(values) > 0, let(segments, lambda s: replace_all(values, s))
        )

    candidates = F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), 1)
    return let(F.when(text.rlike("[0-9@]"), candidates), replace_if_present)


def pseudonymize_text(text: Column, key: str, restore: bool = False) -> Column:
    """Replace PII in ``text`` with pseudonyms, or recover the original values if ``restore``.

    Covers email addresses, dates, IPv4 addresses, IBANs, and card, social security and phone
    numbers. Candidates that fail validation are left unchanged, and null stays null. The key is
    embedded in the query plan: redact it from logs with ``spark.sql.redaction.string.regex``.

    When valid values overlap, the leftmost is replaced. Restoring is exact except in two cases: a
    date may gain leading zeros, and a card number is not restored correctly if it is preceded by
    four digits that happen to form a valid number with the start of its pseudonym.
    """
    return F.coalesce(_replace_pii(text, key, restore)["text"], text)


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Rewrite ``text`` as in ``pseudonymize_text`` and count replacements in ``n_pseudonyms``.

    Each row is processed independently and in full, so duplicate rows are preserved and no shuffle
    is needed. Null or empty text has a count of 0, and empty input returns no rows. Other columns
    pass through, but an existing ``n_pseudonyms`` column is overwritten.
    """
    result = _replace_pii(docs["text"], key, backward=False)
    with_result = docs.select(F.struct("*").alias("row"), result.alias("new"))
    row = F.col("row").withField("text", F.coalesce("new.text", "row.text"))
    row = row.withField("n_pseudonyms", F.coalesce("new.count", F.lit(0)).cast("long"))
    return with_result.select(row.alias("row")).select("row.*")
