"""Normalise and tokenise manually entered text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. Spark's built-in trim strips only spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_WORD = r"(?U)\S+"


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_key(key: Column) -> Column:
    """Normalise a driver code or number to a trimmed upper-case string, or null if blank."""
    return F.nullif(F.upper(trim_whitespace(key.cast("string"))), F.lit(""))


def words(text: Column | str) -> Column:
    """Split text into whitespace-delimited words."""
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def first_word(text: Column | str) -> Column:
    """Return the first element of :func:`words`, or an empty string if there is none."""
    return F.regexp_extract(text, _WORD, 0)


def driver_code(driver: Column) -> Column:
    """Return a standings ``Driver``'s code, or else its id's first three letters in upper case."""
    return F.coalesce(driver["code"], F.upper(F.substring(driver["driverId"], 1, 3)))
