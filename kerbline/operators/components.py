"""Connected components by iterative graph contraction.

The method follows Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE
2020): every node merges into its lowest-ranked neighbour in a pseudo-random order. Each step
removes a constant fraction of the nodes, so even a long chain converges in O(log n) steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.operators.joins import lookup_join
from kerbline.runtime.scratch import ScratchSpace


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each ``node`` to its ``component``, given ``(source, target)`` edges of bigint ids.

    Each component is identified by one of its node ids. Isolated nodes are excluded.
    """
    edges = scratch.save(_canonicalize_edges(edges))
    mappings = []
    while not edges.isEmpty():
        mapping = scratch.save(_merge_targets(edges, step=len(mappings)))
        mappings.append(mapping)
        edges = scratch.save(
            _canonicalize_edges(
                _relabel_nodes(
                    _relabel_nodes(edges, "source", mapping), "target", mapping
                )
            )
        )
    if not mappings:
        return edges.toDF("node", "component")

    # Compose the mappings in reverse, smallest first, to keep total work linear in the edge count.
    components = mappings.pop()
    for previous_mapping in reversed(mappings):
        components = _relabel_nodes(previous_mapping, "component", components)
    return components


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    return (
        edges.where(F.col("source") != F.col("target"))
        .select(
            F.least("source", "target").alias("source"),
            F.greatest("source", "target").alias("target"),
        )
        .distinct()
    )


def _merge_targets(edges: DataFrame, step: int) -> DataFrame:
    """Map each node to the lowest-ranked of itself and its neighbours for this step.

    The first step ranks by node id, so a star centred on its smallest node contracts in one step.
    """

    def sort_key(column: str) -> Column:
        return F.xxhash64(F.lit(step), column) if step else F.col(column)

    min_node = F.when(
        sort_key("source") < sort_key("target"), F.col("source")
    ).otherwise(F.col("target"))
    return (
        edges.select(
            F.explode(F.array("source", "target")).alias("node"),
            min_node.alias("first"),
        )
        .groupBy("node")
        .agg(F.min_by("first", sort_key("first")).alias("component"))
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace node ids in ``column`` with their component ids, leaving unmapped ids unchanged."""
    joined = lookup_join(
        df, mapping.select("node", "component").toDF(column, "_into"), column
    )
    return joined.withColumn(column, F.coalesce("_into", column)).select(df.columns)
