"""Numeric expressions that treat NaN and infinity as missing."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridcast.functions.text import trim_whitespace

_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def is_finite(value: Column) -> Column:
    """Return false for both infinities and for NaN, which Spark orders above infinity."""
    return (value > -math.inf) & (value < math.inf)


def finite(value: Column) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), value)


def parse_number(text: Column) -> Column:
    """Parse a string as a finite double, or return null. A plain cast would also accept '3d'."""
    trimmed = trim_whitespace(text)
    return F.when(trimmed.rlike(_DECIMAL), finite(trimmed.try_cast("double")))


def validate_blend_weight(weight: float) -> float:
    """Reject a blend weight outside [0, 1], which would extrapolate beyond the two inputs."""
    if not 0 <= weight <= 1:
        raise ValueError(f"A blend weight must lie between 0 and 1, not {weight}.")
    return weight


def blend_predictions(
    tree_score: Column, net_score: Column, net_weight: float = 0.5
) -> Column:
    """Return the weighted mean of the tree model and neural network scores."""
    return validate_blend_weight(net_weight) * net_score + (1 - net_weight) * tree_score


def blend_target(prediction: Column, actual: Column, alpha: float = 1.0) -> Column:
    """Interpolate a soft target from the previous prediction towards ``actual`` by ``alpha``."""
    return (1 - validate_blend_weight(alpha)) * prediction + alpha * actual
