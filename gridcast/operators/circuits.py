"""Look up circuit attributes and overtaking tiers by event name."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from gridcast.feature_sets import CIRCUIT
from gridcast.functions.text import first_word
from gridcast.operators.skew import lookup_join
from gridcast.operators.text_search import containment_join

# Fallback tier for events missing from the tier table.
DEFAULT_TIER = 3

# Up to this many circuits are inlined in the query plan; larger tables are joined instead.
MAX_INLINE_CIRCUITS = 64

_ATTRIBUTES = ["circuit_key", *CIRCUIT]


def attach_circuit(
    races: DataFrame, circuits: DataFrame, max_inline: int = MAX_INLINE_CIRCUITS
) -> DataFrame:
    """Add the first circuit by priority whose key is a substring of ``event_name``, or the default.

    Matching is case-insensitive, and a short key can match inside unrelated words.
    ``circuit_matched`` is false for rows that fall back to the default.
    """
    lookup_df = circuits.select(
        "priority", "is_default", F.struct(*_ATTRIBUTES).alias("_circuit")
    )

    def to_array_literal(rows: Iterable[Row]) -> Column:
        circuits_json = json.dumps([row["_circuit"].asDict() for row in rows])
        return F.from_json(
            F.lit(circuits_json), ArrayType(lookup_df.schema["_circuit"].dataType)
        )

    event_name = F.lower("event_name")
    top_rows = lookup_df.orderBy("priority").take(max_inline + 1)
    if len(top_rows) <= max_inline:
        defaults = [row for row in top_rows if row["is_default"]]
        matches = F.filter(
            to_array_literal(top_rows),
            lambda x: event_name.contains(F.lower(x["circuit_key"])),
        )
        matched_df = races.withColumn("_circuit", F.get(matches, 0))
    else:
        defaults = lookup_df.filter("is_default").orderBy("priority").take(1)
        event_names_df = races.select("event_name").distinct()
        matches = containment_join(
            lookup_df, event_names_df, [], F.lower("_circuit.circuit_key"), event_name
        )
        best_match_df = matches.groupBy("event_name").agg(
            F.min_by("_circuit", "priority").alias("_circuit")
        )
        matched_df = lookup_join(races, best_match_df, ["event_name"])

    circuit = F.coalesce("_circuit", F.get(to_array_literal(defaults), 0))
    return matched_df.select(
        *races.columns,
        F.col("_circuit").isNotNull().alias("circuit_matched"),
        *[circuit[attribute].alias(attribute) for attribute in _ATTRIBUTES],
    )


def attach_overtaking(
    df: DataFrame, tiers: DataFrame, default: int = DEFAULT_TIER
) -> DataFrame:
    """Add ``overtaking_tier`` by exact match on the first word of ``event_name``, or the default."""
    return (
        df.withColumn("first_word", first_word("event_name"))
        .join(tiers, "first_word", "left")
        .withColumn("tier_matched", F.col("overtaking_tier").isNotNull())
        .withColumn("overtaking_tier", F.coalesce("overtaking_tier", F.lit(default)))
    )
