"""Skew-resistant joins and ordered windows that stay parallel on hot keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TILE_ROWS = 2048


def repartition_for_compute(
    rows: DataFrame, partition_by: Sequence[Column | str], min_partitions: int = 0
) -> DataFrame:
    """Repartition for work whose cost scales with the number of groups rather than data size.

    Adaptive query execution (AQE) would coalesce many small file writes or model fits into one
    task. Callers that know their workload can set ``min_partitions`` above the session default.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism, min_partitions),
        *partition_by,
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table with one row per key in a way that lets AQE split skewed partitions.

    Skew join optimization requires both sides to be shuffled for the join itself, but a lookup
    just aggregated by the key reuses its partitioning. Adding a hash of the key as a join column
    forces the shuffle. No rows are replicated, so the planner sees the lookup's true size when it
    considers a broadcast join.
    """
    key_hash = F.hash(*[F.col(name).cast("string") for name in on])
    left, right = (df.withColumn("_key_hash", key_hash) for df in (rows, lookup))
    return left.join(right, [*on, "_key_hash"], how).drop("_key_hash")


def tile_join_inputs(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = TILE_ROWS
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt and replicate both sides of a many-to-many join; return them with the tile key columns.

    For each key, both sides are hashed into buckets of about ``tile_rows`` rows, and each pair of
    left and right buckets forms a *tile*. Every matching pair of rows lands in exactly one tile,
    so a hot key is spread over many small tasks.
    """
    left_keys = left.select(*on, F.lit(True).alias("is_left"))
    bucket_counts = (
        left_keys.union(right.select(*on, F.lit(False)))
        .groupBy(*on)
        .agg(
            F.ceil(F.count_if("is_left") / tile_rows).alias("_left"),
            F.ceil(F.count_if(~F.col("is_left")) / tile_rows).alias("_right"),
        )
        .filter("_left > 0 AND _right > 0")
    )
    tile_key = [*on, "_left", "_right"]

    def salt_and_replicate(
        df: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        other_salts = F.explode(
            F.sequence(F.lit(0).cast("long"), F.col(other_salt_col) - 1)
        ).alias(other_salt_col)
        salt = F.pmod(F.xxhash64(*df.columns), salt_col).alias(salt_col)
        salted = lookup_join(df, bucket_counts, on, "inner")
        salted = salted.select(*df.columns, salt, other_salts)
        # Re-alias the columns to avoid ambiguous references in a self-join.
        return repartition_for_compute(salted.toDF(*salted.columns), tile_key)

    return (
        salt_and_replicate(left, "_left", "_right"),
        salt_and_replicate(right, "_right", "_left"),
        tile_key,
    )


def with_running_totals(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    chunk: Column,
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add running sums within each group, and the group's row count as ``group_rows``.

    ``chunk`` must split the sort order into contiguous ranges. Sums are computed per chunk and
    offset by the total of all preceding chunks, so the group-wide window sees one row per chunk.
    """
    chunked = rows.withColumn("_chunk", chunk)
    chunk_key = [*partition_by, "_chunk"]
    group_window = Window.partitionBy(*partition_by)
    preceding_chunks = group_window.orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    chunk_offsets = (
        chunked.groupBy(*chunk_key)
        .agg(
            F.count("*").alias("_rows"),
            *[F.sum(v).alias(name) for name, v in totals.items()],
        )
        .select(
            *chunk_key,
            F.sum("_rows").over(group_window).alias("group_rows"),
            F.struct(
                *[F.sum(name).over(preceding_chunks).alias(name) for name in totals]
            ).alias("_carried"),
        )
    )
    running_window = Window.partitionBy(*chunk_key).orderBy(*order_by)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_sums = {
        name: F.sum(value).over(running_window)
        + F.coalesce(F.col("_carried")[name], F.lit(0))
        for name, value in totals.items()
    }
    return (
        chunked.join(chunk_offsets, chunk_key)
        .withColumns(running_sums)
        .drop("_chunk", "_carried")
    )


def with_previous_non_null(
    rows: DataFrame,
    partition_by: Sequence[str],
    time_col: str,
    tiebreakers: Sequence[Column | str],
    value: Column,
    output: str,
) -> DataFrame:
    """Add the last non-null ``value`` among the group's preceding rows as column ``output``.

    Rows are ordered by ``time_col``, then ``tiebreakers``. The window is partitioned by hour and
    falls back to the last value carried forward from earlier hours.
    """
    hourly = rows.withColumns(
        {"_hour": F.floor(F.unix_seconds(time_col) / 3600), "_value": value}
    )
    hour_key = [*partition_by, "_hour"]
    sort_key = F.when(F.col("_value").isNotNull(), F.struct(time_col, *tiebreakers))
    frame_bounds = (Window.unboundedPreceding, -1)
    preceding_hours = (
        Window.partitionBy(*partition_by).orderBy("_hour").rowsBetween(*frame_bounds)
    )
    carried_forward = (
        hourly.groupBy(*hour_key)
        .agg(F.max_by("_value", sort_key).alias("_value"))
        .select(
            *hour_key, F.last("_value", True).over(preceding_hours).alias("_carried")
        )
    )
    preceding_rows = (
        Window.partitionBy(*hour_key)
        .orderBy(time_col, *tiebreakers)
        .rowsBetween(*frame_bounds)
    )
    return (
        hourly.join(carried_forward, hour_key)
        .withColumn(
            output, F.coalesce(F.last("_value", True).over(preceding_rows), "_carried")
        )
        .drop("_hour", "_value", "_carried")
    )
