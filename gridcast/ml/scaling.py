"""Feature scaling that is fitted once and then applied unchanged."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALING_SCHEMA = (
    "struct<features: array<string>, mean: array<double>, deviation: array<double>>"
)


class Scaling(NamedTuple):
    """The mean and standard deviation of each feature."""

    features: Sequence[str]
    mean: Sequence[float]
    deviation: Sequence[float]


def identity_scaling(features: Sequence[str]) -> Scaling:
    """Return a scaling that leaves values unchanged."""
    return Scaling(list(features), [0.0] * len(features), [1.0] * len(features))


def fit_scaling(df: DataFrame, features: Sequence[str]) -> Scaling:
    """Compute means and population standard deviations in one pass; constant features get stddev 1.

    MLlib's ``StandardScaler`` would use the sample stddev. Empty input gives :func:`identity_scaling`.
    """
    means = [F.coalesce(F.avg(name), F.lit(0.0)) for name in features]
    stddevs = [
        F.when(F.min(name) < F.max(name), F.stddev_pop(name)).otherwise(1.0)
        for name in features
    ]
    return Scaling(list(features), *df.agg(F.array(*means), F.array(*stddevs)).first())


def standardize(df: DataFrame, scaling: Scaling) -> DataFrame:
    """Add each feature's z-score as ``z_NAME``."""
    return df.withColumns(
        {
            f"z_{name}": (F.col(name) - mean) / stddev
            for name, mean, stddev in zip(*scaling)
        }
    )
