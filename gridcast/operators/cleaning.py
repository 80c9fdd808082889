"""Detect, impute and drop missing values."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.numbers import finite, is_finite
from gridcast.keys import RACE_KEY


def nullify_non_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN and infinity with null so they do not distort means or sort order."""
    return df.withColumns({name: finite(F.col(name)) for name in columns})


def all_finite(columns: Sequence[str]) -> Column:
    """Return whether all the given columns are finite. The result is never null."""
    checks = [F.col(name).isNotNull() & is_finite(F.col(name)) for name in columns]
    return reduce(operator.and_, checks)


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null or non-finite value in any of the given columns."""
    return df.filter(all_finite(columns))


def fill_constants(df: DataFrame, values: Mapping[str, float]) -> DataFrame:
    """Fill nulls in each named column with the corresponding constant."""
    return df.withColumns(
        {name: F.coalesce(name, F.lit(v)) for name, v in values.items()}
    )


def impute_mean(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = RACE_KEY,
    fallback: float | None = None,
) -> DataFrame:
    """Impute nulls with the group mean, or with ``fallback`` if the whole group is null."""
    window = Window.partitionBy(*by)
    return df.withColumns(
        {
            name: F.coalesce(name, F.avg(name).over(window), F.lit(fallback))
            for name in columns
        }
    )


def union_seasons(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
