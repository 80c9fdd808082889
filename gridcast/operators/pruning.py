"""Prune scans of a large table using the keys of a small DataFrame."""

import operator
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of keys pushed down to a scan as literals.
MAX_LITERAL_KEYS = 200
# Parquet pushdown checks each value of an IN list up to this size, but only the min/max range of
# a longer list.
_SHORT_LIST_SIZE = 10


def _range_predicates(keys_df: DataFrame, key_cols: Sequence[str]) -> dict[str, Column]:
    """Build a min/max range predicate for each key column that has no nulls in ``keys_df``."""
    bounds = [
        F.struct(F.min(name), F.max(name), F.count(name) == F.count("*"))
        for name in key_cols
    ]
    return {
        name: F.col(name).between(F.lit(low), F.lit(high))
        for name, (low, high, has_no_nulls) in zip(
            key_cols, keys_df.agg(*bounds).first()
        )
        if has_no_nulls
    }


def prune_by_range(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to the min/max range of each key column in ``keys_df``.

    The bounds are collected eagerly and used as literals, which unlike a join enables partition
    pruning and file skipping. Columns that contain nulls in ``keys_df`` are not used for pruning.
    """
    for in_range in _range_predicates(keys_df, key_cols).values():
        df = df.filter(in_range)
    return df


def build_pruning_predicate(keys_df: DataFrame, key_cols: Sequence[str]) -> Column:
    """Build a literal predicate that is true for every row matching a key in ``keys_df``.

    Scans of files sorted by ``key_cols`` can then skip the pages between sparse keys, which a range
    filter would read. Above :data:`MAX_LITERAL_KEYS` distinct keys, it uses the longest prefix of
    ``key_cols`` that stays within the limit. If no columns remain, the predicate is always true.
    """

    def build_in_predicate(column: Column, values: Sequence[object]) -> Column:
        batches = batched(sorted(set(values) - {None}), _SHORT_LIST_SIZE)
        null_predicate = column.isNull() if None in values else F.lit(False)
        return reduce(
            operator.or_, [column.isin(*batch) for batch in batches], null_predicate
        )

    keys = (
        keys_df.select(*key_cols).distinct().take(MAX_LITERAL_KEYS + 1)
        if key_cols
        else []
    )
    if len(keys) > MAX_LITERAL_KEYS:
        return build_pruning_predicate(keys_df, key_cols[:-1])
    return reduce(
        operator.and_,
        map(build_in_predicate, map(F.col, key_cols), zip(*keys)),
        F.lit(True),
    )


def build_key_filter(
    keys_df: DataFrame, key_cols: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Build a reusable :func:`filter_by_keys` that uses whichever ``key_cols`` each table has."""
    range_predicates = _range_predicates(keys_df, key_cols)

    def apply_key_filter(df: DataFrame) -> DataFrame:
        join_cols = [name for name in key_cols if name in df.columns]
        for name in range_predicates.keys() & join_cols:
            df = df.filter(range_predicates[name])
        distinct_keys_df = keys_df.select(
            *[F.col(name).alias(f"_{name}") for name in join_cols]
        ).distinct()
        join_conditions = [
            F.col(name).eqNullSafe(F.col(f"_{name}")) for name in join_cols
        ]
        return df.join(distinct_keys_df, join_conditions or F.lit(True), "left_semi")

    return apply_key_filter


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Keep the rows of ``df`` that match ``keys_df`` on ``key_cols``, using null-safe equality."""
    return build_key_filter(keys_df, key_cols)(df)
