"""Group all versions of a story by applying both deduplication rules transitively."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_distinct,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from marketsignals.operators.corpus import LINK_KEYS, STORY_KEYS, drop_incomplete
from marketsignals.operators.skew import (
    join_lookup,
    split_crowded,
    with_group_aggregates,
)
from marketsignals.sources.scratch import materialize

MAX_EDGES_PER_TASK = 500_000


def _union_find(edges: pa.Table) -> pa.Table:
    """Label each URL of a single symbol with the root URL of its connected component."""
    parent: dict[str, str] = {}

    def find(url: str) -> str:
        while (parent_url := parent.setdefault(url, url)) != url:
            parent[url] = parent[parent_url]
            url = parent[url]
        return url

    for url, other in zip(
        edges["url"].to_pylist(), edges["other"].to_pylist(), strict=True
    ):
        min_root, max_root = sorted((find(url), find(other)))
        parent[max_root] = min_root
    urls = list(parent)
    return pa.table(
        {
            "symbol": pa.repeat(edges["symbol"][0], len(urls)),
            "url": urls,
            "label": list(map(find, urls)),
        }
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the URLs in ``column`` with their materialized labels, leaving unlabelled URLs unchanged."""
    lookup = labels.toDF("symbol", column, "_label")
    joined = join_lookup(df, lookup, ["symbol", column], "left", salt_by=df.columns)
    return joined.withColumn(column, coalesce("_label", column)).select(*df.columns)


def find_connected_components(
    edges: DataFrame, max_edges: int = MAX_EDGES_PER_TASK, depth: int = 0
) -> DataFrame:
    """Assign the same ``label`` to all URLs connected by ``edges(symbol, url, other)``.

    A symbol with at most ``max_edges`` edges is solved in one task. A larger graph is first reduced by
    randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): each node maps to the node with the lowest hash
    among itself and its neighbours. Each pass removes a constant fraction of the nodes, even on a path graph.
    """
    small, large = split_crowded(
        materialize(edges.filter("url != other").distinct(), "edges"),
        ["symbol"],
        max_edges,
    )
    labels = small.groupBy("symbol").applyInArrow(
        _union_find, "symbol string, url string, label string"
    )
    if large is None:
        return materialize(labels, "labels")
    min_endpoint = least(
        *(
            struct(xxhash64(col, lit(depth)), F.col(col).alias("label"))
            for col in ("url", "other")
        )
    )
    endpoints = large.select(
        "symbol",
        explode(array("url", "other")).alias("url"),
        min_endpoint.alias("lowest"),
    )
    representatives = materialize(
        endpoints.groupBy(*LINK_KEYS).agg(F.min("lowest")["label"].alias("label")),
        "hooks",
    )
    contracted = _relabel(
        _relabel(large, "url", representatives), "other", representatives
    )
    merged = _relabel(
        representatives,
        "label",
        find_connected_components(contracted, max_edges, depth + 1),
    )
    return materialize(labels.unionByName(merged), "labels")


def assign_story_groups(
    articles: DataFrame, max_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """For each complete feed row, return its story group's first row, row count and distinct URL count.

    Rows that share a URL form one node, and URLs with the same title and time are all connected
    to a single representative, so there are never more edges than rows.
    """
    complete_df = materialize(
        drop_incomplete(articles).select("source", "ingest_seq", "url", *STORY_KEYS),
        "story-rows",
    )
    edges = with_group_aggregates(
        complete_df,
        STORY_KEYS,
        F.min("url").alias("other"),
        F.max("url").alias("last"),
        salt_by=["ingest_seq"],
        having=F.col("other") != F.col("last"),
    )
    labels = find_connected_components(edges.select(*LINK_KEYS, "other"), max_edges)
    labelled = _relabel(
        complete_df.select(
            "source", "ingest_seq", *LINK_KEYS, F.col("url").alias("group")
        ),
        "group",
        labels,
    )
    groups = with_group_aggregates(
        materialize(labelled, "labelled-rows"),
        ["symbol", "group"],
        F.min(struct("source", "ingest_seq")).alias("first"),
        count("*").alias("group_rows"),
        count_distinct("url").alias("group_urls"),
        salt_by=["ingest_seq"],
    )
    return groups.selectExpr(
        "source",
        "ingest_seq",
        "symbol",
        "first.source AS first_source",
        "first.ingest_seq AS first_seq",
        "group_rows",
        "group_urls",
    )
