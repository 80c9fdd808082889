"""Skew-safe DataFrame transformations shared across operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALT_BUCKETS = 256


def with_group_aggregates(
    df: DataFrame,
    group: Sequence[str],
    salt_col: str,
    **aggs: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add group aggregates to each row, given as ``name=(F.min, column)``: min, max or sum.

    Unlike a plain window, this never shuffles a whole group into one partition. Rows are
    pre-aggregated by salt bucket, only one row per bucket is combined, and adaptive query
    execution can further split the join back to the input. Rows with a null in any ``group``
    column are dropped.
    """
    salted = df.withColumn("_slice", F.pmod(F.xxhash64(salt_col), F.lit(SALT_BUCKETS)))
    window = Window.partitionBy(*group)
    totals = (
        salted.groupBy(*group, "_slice")
        .agg(*[agg_fn(column).alias(name) for name, (agg_fn, column) in aggs.items()])
        .withColumns(
            {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggs.items()}
        )
    )
    return salted.join(totals, [*group, "_slice"]).drop("_slice")


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", by: Sequence[str] = ("text",)
) -> DataFrame:
    """Keep one row per ``key``, with the greatest ``by`` values. All null-key rows are kept.

    Checks for duplicate keys first to avoid shuffling full rows when there are none.
    """
    non_null = df.filter(F.col(key).isNotNull())
    if non_null.groupBy(key).count().filter("count > 1").isEmpty():
        return df
    deduped = non_null.groupBy(key).agg(
        F.max_by(F.struct("*"), F.struct(*by)).alias("row")
    )
    return deduped.select("row.*").union(df.filter(F.col(key).isNull()))


def deduplicate_texts_by_id(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` with one row per non-null id."""
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return deduplicate_by_key(texts.filter(F.col("doc_id").isNotNull()))


def exclude_doc_ids(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``rejected`` on ``doc_id``, preserving column order."""
    rejected_ids = rejected.select(F.col("doc_id").alias("rejected_id"))
    return docs.join(
        rejected_ids, docs["doc_id"] == rejected_ids["rejected_id"], "left_anti"
    )
