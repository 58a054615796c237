"""Compute per-row link counts and connected components from links between distinct items.

A group of near-duplicates has quadratically many links, so the links are never shuffled. Each task
aggregates them locally and emits, per item, the linked row count and the smallest reachable item.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.operators.components import connected_components
from kerbline.operators.joins import lookup_join
from kerbline.runtime.scratch import ScratchSpace

LINK_SUMMARY_SCHEMA = "item long, partners long, reaches long"


def summarize_links(
    items: np.ndarray, row_counts: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Summarize links between ``items[left]`` and ``items[right]`` as :data:`LINK_SUMMARY_SCHEMA`.

    ``row_counts`` is the number of rows each item represents. ``items`` may contain duplicates.
    """
    unique_items, node_ids = np.unique(items, return_inverse=True)
    source_nodes = node_ids[np.concatenate([left, right])]
    target_indices = np.concatenate([right, left])
    partner_counts = np.bincount(
        source_nodes, row_counts[target_indices], len(unique_items)
    ).astype(np.int64)
    component_labels = _label_connected_components(
        len(unique_items), source_nodes, node_ids[target_indices]
    )
    is_linked = partner_counts > 0
    return pa.table(
        {
            "item": unique_items[is_linked],
            "partners": partner_counts[is_linked],
            "reaches": unique_items[component_labels[is_linked]],
        }
    )


def _label_connected_components(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Label each node with its component's smallest node, using hooking and pointer jumping."""
    root = np.arange(num_nodes)
    while len(sources):
        np.minimum.at(root, sources, targets)
        while not np.array_equal(root, root[root]):
            root = root[root]
        roots_differ = root[sources] != root[targets]
        sources = root[sources[roots_differ]]
        targets = root[targets[roots_differ]]
    return root


def with_components(
    members: DataFrame, summaries: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to ``members``, which has ``id`` and ``item`` columns.

    Rows with the same item are linked, and rows with a null item have no links. Each link between
    two items must be counted in exactly one of the ``summaries``. ``component_id`` is the smallest
    id in the component, or null if all ids are null. Linked rows also get an opaque ``component``.
    """
    summaries = scratch.save(summaries)
    edges = summaries.select(
        F.col("item").alias("source"), F.col("reaches").alias("target")
    )
    components = connected_components(edges, scratch).withColumnRenamed("node", "item")
    item_records = (
        members.where(F.col("item").isNotNull())
        .select("item", "id", F.lit(1).cast("long").alias("partners"))
        .unionByName(summaries.drop("reaches"), allowMissingColumns=True)
        .unionByName(components, allowMissingColumns=True)
    )
    linked_items = scratch.save(
        item_records.groupBy("item")
        .agg(
            (F.sum("partners") - 1).alias("n_links"),
            F.min("id").alias("first_id"),
            F.coalesce(F.max("component"), "item").alias("component"),
        )
        .where(F.col("n_links") > 0)
    )
    component_ids = linked_items.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labelled_items = lookup_join(linked_items, component_ids, "component").drop(
        "first_id"
    )
    return lookup_join(members, labelled_items, "item").withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)),
            "component_id": F.coalesce("component_id", "id"),
        }
    )
