"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.grouping import with_group_aggregates
from gridcast.llm.workspace import Store


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(F.col("other").alias("id"), F.col("id").alias("other"))
    return edges.select(F.inline(F.array(F.struct("id", "other"), reversed_edge)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = with_group_aggregates(
        _symmetrize_edges(edges), ["id"], "other", least=(F.min, "other")
    )
    return neighbours.filter("other > id").select(
        F.col("other").alias("id"), F.least("id", "least").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    neighbours = with_group_aggregates(edges, ["id"], "other", least=(F.min, "other"))
    src_id = F.when(F.col("other") == F.col("least"), F.col("id")).otherwise(
        F.col("other")
    )
    return neighbours.select(
        src_id.alias("id"), F.col("least").alias("other")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    nodes = _symmetrize_edges(edges).groupBy("id")
    degrees = nodes.agg(F.count("*").alias("degree"), F.min("other").alias("least"))
    return degrees.filter("least < id AND degree > 1").isEmpty()


def connected_components(input_edges: DataFrame, store: Store) -> DataFrame:
    """Map each ``id`` to its ``component_id``, the minimum id in its connected component.

    ``input_edges`` has columns ``id`` and ``other``. The minimum id of each component is omitted
    from the result. The number of iterations is logarithmic in the longest path length, and each
    step reads from a materialized table.
    """
    ordered_ids = [
        F.greatest("id", "other").alias("id"),
        F.least("id", "other").alias("other"),
    ]
    edges = store(input_edges.filter("id != other").select(*ordered_ids).distinct())
    while not _is_star_forest(edges):
        edges = store(_small_star(store(_large_star(edges))))
    return edges.withColumnRenamed("other", "component_id")


def merge_labels(labels: np.ndarray, members: np.ndarray) -> None:
    """Merge the components of ``members`` in place under their minimum label, within one task."""
    member_labels = labels[members]
    if member_labels.min() != member_labels.max():
        labels[np.isin(labels, member_labels)] = member_labels.min()
