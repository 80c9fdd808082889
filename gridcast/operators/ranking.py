"""Rank rows within a race in ascending order, with nulls last and ties broken by the lower key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.feature_sets import PROXY_LABEL
from gridcast.keys import RACE_KEY

# Round mean lap times to this many decimals so floating-point summation order does not break ties.
_PACE_DECIMALS = 9


def row_number_by(
    order_col: Column | str,
    key_col: str = "driver",
    partition_cols: Sequence[str] = RACE_KEY,
) -> Column:
    """Return the 1-based row number within each partition, by default a race."""
    return F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(
            F.asc_nulls_last(order_col), key_col
        )
    )


def predicted_rank(
    scored_df: DataFrame, score_col: str = "score", key_col: str = "driver"
) -> DataFrame:
    """Add ``predicted_rank``, the finishing order implied by the scores."""
    return scored_df.withColumn("predicted_rank", row_number_by(score_col, key_col))


def top_k(
    scored_df: DataFrame, k: int, score_col: str = "score", key_col: str = "driver"
) -> DataFrame:
    """Return the ``k`` top-ranked rows of each race, with their ``predicted_rank``."""
    return predicted_rank(scored_df, score_col, key_col).filter(
        F.col("predicted_rank") <= k
    )


def classification_order(order_col: str, key_col: str = "driver") -> list[Column]:
    """Return the sort order of a race classification, for ``orderBy`` or a sorted write."""
    return [F.asc_nulls_last(order_col), F.asc(key_col)]


def proxy_label(features_df: DataFrame, key_col: str = "driver") -> DataFrame:
    """Add a proxy label for the finish position, for use before the race is run.

    The label is the historical pace rank plus half the grid rank, or null if either is missing.
    """
    pace = F.round("hist_lap_s", _PACE_DECIMALS)
    pace_rank = F.when(F.col("hist_lap_s").isNotNull(), row_number_by(pace, key_col))
    return features_df.withColumn(PROXY_LABEL, pace_rank + F.col("grid_rank") / 2)
