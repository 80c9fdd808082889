"""Blocked self-join on shared keys that avoids materializing a row per pair of items.

Items that share keys are grouped, and each group is split into *blocks* of bounded size. Two blocks
that share a key form a *tile*, which is compared in a single task. Each pair of items is therefore
compared in at most one tile regardless of how many keys it shares, and each item is shuffled once
per tile rather than once per pair.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.grouping import with_group_aggregates
from gridcast.operators.skew import repartition_for_compute


def assign_blocks(
    members: DataFrame, group: Column, load: Column, target_load: int
) -> DataFrame:
    """Assign each ``id`` to a ``block`` within its group, up to roughly ``target_load`` per block.

    ``lead`` flags one block per group: all of a small group, or a random subset of a large one.
    """
    grouped = members.withColumn("_group", group)
    with_load = with_group_aggregates(grouped, ["_group"], "id", _load=(F.sum, load))
    salt = F.pmod(F.xxhash64("id"), F.ceil(F.col("_load") / target_load))
    block = F.xxhash64("_group", salt).alias("block")
    is_lead = (salt == 0).alias("lead")
    return with_load.select(*members.columns, block, is_lead)


def block_lists(
    postings: DataFrame, blocks: DataFrame, *aggregates: Column
) -> DataFrame:
    """Group (``id``, ``key``) postings by key and block, returning ``ids`` and any aggregates."""
    grouped = postings.join(blocks, "id").groupBy("key", "block")
    return grouped.agg(F.collect_list("id").alias("ids"), *aggregates)


def exclude_most_common(posting_lists: DataFrame, column: str) -> DataFrame:
    """Drop the ``block_lists`` rows that have their key's most common non-null ``column`` value.

    When the remaining rows are used as hosts, the dropped rows are still compared with all of
    them, but never with each other.
    """
    counts = (
        posting_lists.filter(F.col(column).isNotNull()).groupBy("key", column).count()
    )
    most_common = counts.groupBy("key").agg(
        F.max(F.struct("count", column))[column].alias(column)
    )
    return posting_lists.join(most_common, ["key", column], "left_anti")


def compare_in_tiles(
    posting_lists: DataFrame,
    hosts: DataFrame,
    items: DataFrame,
    compare: Callable[[pa.Table], pa.Table],
    schema: str,
    join_condition: str = "true",
) -> DataFrame:
    """Join ``block_lists`` rows to their ``hosts`` subset and run ``compare`` on each tile's items.

    ``join_condition`` is an additional SQL predicate on the two posting lists, aliased ``guest``
    and ``host``. A tile contains only the items that share a key with the opposite block. Their
    ``side`` is -1 or 1, or 0 when a block is compared with itself.
    """

    def build_side(alias: str, partner_alias: str) -> Column:
        return F.struct(
            f"{alias}.block",
            F.col(f"{partner_alias}.block").alias("partner"),
            f"{alias}.ids",
        )

    members = (
        posting_lists.select("key", F.struct("*").alias("guest"))
        .join(hosts.select("key", F.struct("*").alias("host")), "key")
        .filter(join_condition)
        .select(
            F.inline(
                F.array_distinct(
                    F.array(build_side("guest", "host"), build_side("host", "guest"))
                )
            )
        )
        .groupBy("block", "partner")
        .agg(F.array_distinct(F.flatten(F.collect_set("ids"))).alias("ids"))
        .select(
            F.least("block", "partner").alias("low"),
            F.greatest("block", "partner").alias("high"),
            F.expr("int(block > partner) - int(block < partner)").alias("side"),
            F.explode("ids").alias("id"),
        )
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return compare(tile)

    tiles = repartition_for_compute(members.join(items, "id"), ["low", "high"]).groupBy(
        "low", "high"
    )
    return tiles.applyInArrow(compare_tile, schema)
