"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from marketsignals.operators.skew import join_lookup, with_group_aggregates
from marketsignals.sources.scratch import materialize

MAX_EDGES_PER_TASK = 1_000_000

# Instead of all matching pairs, searches emit spanning edges and link counts to be summed per node.
MATCH_SCHEMA = "node long, other long, n_links long"


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges to a union-find forest in which each node is labelled with the minimum index in its component."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edges := [np.column_stack([batch["node"], batch["other"]]) for batch in batches]:
        nodes, node_indices = np.unique(
            np.concatenate(edges).ravel(), return_inverse=True
        )
        labels = merge_labels(
            np.arange(len(nodes)), node_indices[0::2], node_indices[1::2]
        )
        yield pa.record_batch({"node": nodes, "component": nodes[labels]})


def with_component(
    df: DataFrame, node_col: str, components: DataFrame, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the component id of ``node_col``. An isolated node is its own component."""
    joined = join_lookup(
        df,
        components.toDF(node_col, "_component"),
        [node_col],
        "left",
        salt_by=df.columns,
    )
    return joined.select(
        *(c for c in df.columns if c != output_col),
        coalesce("_component", node_col).alias(output_col),
    )


def connected_components(
    edges: DataFrame, max_edges: int = MAX_EDGES_PER_TASK, depth: int = 0
) -> DataFrame:
    """Label each ``node`` in ``edges(node, other)`` with its ``component``, the minimum node id reachable from it.

    Graphs with more than ``max_edges`` edges are reduced by randomised contraction (Bögeholz, Brand and Todor, ICDE
    2020): each node is mapped to the node with the lowest hash among itself and its neighbours, which removes a
    constant fraction of the nodes even on a path graph. Once within the limit, the graph is solved in a single task.
    No data is collected to the driver.
    """
    edges = materialize(
        edges.select("node", "other").filter("node != other").distinct(), "edges"
    )
    if edges.count() <= max_edges:
        return materialize(
            edges.coalesce(1).mapInArrow(
                _find_local_components, "node long, component long"
            ),
            "components",
        )
    min_by_hash = least(
        *(struct(xxhash64(c, lit(depth)), col(c).alias("hub")) for c in edges.columns)
    )
    endpoints = edges.select(
        explode(array("node", "other")).alias("node"), min_by_hash.alias("lowest")
    )
    hubs = materialize(
        endpoints.groupBy("node").agg(F.min("lowest")["hub"].alias("hub")), "hubs"
    )
    contracted = with_component(
        with_component(edges, "node", hubs, "node"), "other", hubs, "other"
    )
    merged = with_component(
        hubs, "hub", connected_components(contracted, max_edges, depth + 1), "hub"
    )
    merged = materialize(merged, "merged")
    labels = materialize(
        merged.groupBy("hub").agg(F.min("node").alias("component")), "names"
    )
    return materialize(
        with_component(merged, "hub", labels, "component").select("node", "component"),
        "components",
    )


def summarize_duplicate_classes(classes: DataFrame, matches: DataFrame) -> DataFrame:
    """Aggregate ``MATCH_SCHEMA`` matches between exact-duplicate classes into one result per class.

    ``classes`` has a ``node``, its minimum row id ``first`` and its row count ``copies``. Only classes with duplicates
    or matches are returned, with ``first`` set to the minimum row id in the whole component and ``n_links`` to the
    number of other rows directly linked to each row of the class.
    """
    members = materialize(
        connected_components(matches).join(classes.select("node", "first"), "node"),
        "members",
    )
    members = with_group_aggregates(
        members, ["component"], F.min("first").alias("lowest"), salt_by=["node"]
    )
    link_counts = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    joined = classes.join(
        members.select("node", "lowest").join(link_counts, "node", "left"),
        "node",
        "left",
    )
    updates = {
        "first": coalesce("lowest", "first"),
        "n_links": col("copies") - 1 + zeroifnull("n_links"),
    }
    return materialize(
        joined.filter("copies > 1 OR lowest IS NOT NULL")
        .withColumns(updates)
        .drop("lowest"),
        "outcomes",
    )
