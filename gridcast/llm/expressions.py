"""Column expression helpers shared across operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda acc: body(acc))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the truncated quotient, exact even where a double would lose precision."""
    return F.call_function("div", dividend, F.lit(divisor))


def multiply_as_decimal(left: Column, right: Column | int) -> Column:
    """Multiply two 64-bit integers as decimals to avoid overflow."""
    return left.cast("decimal(19, 0)") * right


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))
