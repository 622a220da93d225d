"""Near-duplicate detection by cosine similarity, using an inverted multi-index with exact verification.

Each vector is assigned to one cell and probes its nearest cells. A pair is compared if either probes the other's cell.
Adjacent cells of the same label are grouped into shards, so a vector is shuffled only once per shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    expr,
    first,
    size,
    when,
    xxhash64,
)

from marketsignals.llm.arrays import from_lists, positions_within_rows, to_lists
from marketsignals.llm.components import (
    MATCH_SCHEMA,
    summarize_duplicate_classes,
    merge_labels,
)
from marketsignals.llm.multi_index import (
    ROW_BATCH_SIZE,
    MultiIndex,
    fit_multi_index,
    normalize_rows,
)
from marketsignals.llm.sampling import MAX_SAMPLE_BYTES, sample_rows, collect_sample
from marketsignals.llm.tiles import search_tiles
from marketsignals.operators.skew import join_lookup
from marketsignals.sources.scratch import materialize
from marketsignals.sources.tables import empty_table

_COSINE_BATCH_SIZE = 64
_COSINES_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class EmbeddingSettings:
    """Similarity threshold and index settings for embedding deduplication.

    Attributes:
        threshold: Minimum cosine similarity for two vectors to be linked.
        target_recall: Recall of pairs at the threshold, used to choose the number of probes. More similar pairs
            need fewer probes.
        cell_size: Target number of vectors per cell. The grid is sized for the label with the most vectors.
        max_side: Maximum number of centroids per codebook. Oversized cells are still searched in full.
        max_examples: Maximum number of distinct vectors sampled to fit the codebooks. All vectors are indexed.
        max_example_bytes: Size limit of that sample, in bytes.
        tile_size: Number of vector components a task holds per side. Does not affect the result.
    """

    threshold: float = 0.93
    target_recall: float = 0.98
    cell_size: int = 16
    max_side: int = 2048
    max_examples: int = 50_000
    max_example_bytes: int = MAX_SAMPLE_BYTES
    tile_size: int = 1 << 19

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.target_recall <= 1):
            raise ValueError(
                "threshold and target_recall must be above 0 and at most 1"
            )


def _with_vector_hashes(embeddings: DataFrame) -> DataFrame:
    """Hash each row's label and vector into ``node`` and ``check``. Both are null for invalid rows."""
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    rows = embeddings.select(
        col("vec_id").cast("long").alias("vec_id"), "label", vector.alias("vector")
    )
    is_valid = expr(
        "vec_id IS NOT NULL AND label IS NOT NULL AND exists(vector, x -> x != 0)"
        " AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )
    return rows.select(
        "vec_id",
        "vector",
        size("vector").alias("size"),
        xxhash64("label", size("vector")).alias("space"),
        when(is_valid, xxhash64("label", "vector")).alias("node"),
        when(is_valid, F.hash("label", "vector")).alias("check"),
    )


def _to_unit_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int | None = None
) -> np.ndarray:
    """Return L2-normalized rows. Truncating or zero-padding to ``dimensions`` is only for cell assignment."""
    values, lengths = from_lists(vectors)
    if dimensions is None or (lengths == dimensions).all():
        return normalize_rows(values.reshape(len(lengths), -1))
    matrix = np.zeros((len(lengths), dimensions))
    positions = positions_within_rows(lengths)
    in_bounds = positions < dimensions
    matrix[
        np.repeat(np.arange(len(lengths)), lengths)[in_bounds], positions[in_bounds]
    ] = values[in_bounds]
    return normalize_rows(matrix)


def _fit_index(classes: DataFrame, settings: EmbeddingSettings) -> MultiIndex | None:
    largest = (
        classes.groupBy("space", "size").count().orderBy(desc("count"), "size").first()
    )
    if largest is None:
        return None
    sampled_rows = sample_rows(
        classes.filter(col("size") == largest["size"]), ["node"], settings.max_examples
    )
    sample = collect_sample(
        sampled_rows, settings.max_examples, 8 * col("size"), settings.max_example_bytes
    )
    vectors = (
        _to_unit_matrix(sample["vector"])
        if sample.num_rows
        else np.eye(1, largest["size"])
    )
    n_centroids = min(
        settings.max_side, 1 + isqrt(largest["count"] // settings.cell_size)
    )
    return fit_multi_index(
        vectors, n_centroids, settings.threshold, settings.target_recall
    )


def _match_tile(indexed: pa.Table, queries: pa.Table, threshold: float) -> pa.Table:
    """Compare each cell's vectors with the queries that probe it, and return a spanning forest with link counts.

    Vectors that probe each other's cells are compared twice, but counted only when the lower node is the query.
    """
    if not (indexed.num_rows and queries.num_rows):
        return pa.table(
            dict.fromkeys(["node", "other", "n_links"], np.empty(0, np.int64))
        )
    tile = pa.concat_tables([indexed, queries], promote_options="default")
    vectors = _to_unit_matrix(tile["vector"])
    nodes = np.asarray(tile["node"])
    copies = np.asarray(tile["copies"])
    cells = from_lists(tile["cells"])[0].reshape(len(nodes), -1)
    assigned_cells = cells[:, 0]
    n_indexed = indexed.num_rows
    labels = np.arange(len(nodes))
    n_links = np.zeros(len(nodes), np.int64)
    for cell in np.unique(assigned_cells[:n_indexed]):
        cell_rows = np.flatnonzero(assigned_cells[:n_indexed] == cell)
        query_rows = (
            n_indexed + np.flatnonzero(cells[n_indexed:] == cell) // cells.shape[1]
        )
        for block in np.array_split(
            query_rows, 1 + len(query_rows) * len(cell_rows) // _COSINES_AT_ONCE
        ):
            linked = vectors[block] @ vectors[cell_rows].T >= threshold
            matched_queries = block[linked.any(axis=1)]
            linked = linked[linked.any(axis=1)]
            query_cells, inverse = np.unique(
                assigned_cells[matched_queries], return_inverse=True
            )
            is_mutual_probe = (query_cells[:, None, None] == cells[cell_rows]).any(
                axis=2
            )[inverse]
            linked &= (
                nodes[matched_queries, None] < nodes[cell_rows]
            ) | ~is_mutual_probe
            n_links[matched_queries] += linked @ copies[cell_rows]
            n_links[cell_rows] += copies[matched_queries] @ linked
            query_idx, neighbour_idx = np.nonzero(linked)
            labels = merge_labels(
                labels, matched_queries[query_idx], cell_rows[neighbour_idx]
            )
    return pa.table({"node": nodes, "other": nodes[labels], "n_links": n_links}).filter(
        pa.array(n_links > 0)
    )


def _find_matches(
    classes: DataFrame, index: MultiIndex, settings: EmbeddingSettings
) -> DataFrame:
    def probe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            for start in range(0, len(vectors), ROW_BATCH_SIZE):
                cells = index.nearest_cells(
                    _to_unit_matrix(
                        vectors[start : start + ROW_BATCH_SIZE], index.dimensions
                    )
                )
                yield to_lists(
                    cells.ravel().astype(np.int32), np.full(len(cells), index.probes)
                )

    probed = materialize(
        classes.withColumn("cells", arrow_udf(probe, "array<int>")("vector")),
        "probed-vectors",
    )
    shards_expr = f"array_distinct(transform(cells, cell -> xxhash64(space, cell DIV {_COSINE_BATCH_SIZE})))"
    columns = ("node", "size", "copies", "cells", "vector")
    indexed = probed.selectExpr(f"{shards_expr}[0] AS shard", *columns)
    queries = probed.selectExpr(f"explode({shards_expr}) AS shard", *columns)
    match_fn = partial(_match_tile, threshold=settings.threshold)
    return materialize(
        search_tiles(indexed, queries, match_fn, MATCH_SCHEMA, settings.tile_size),
        "vector-matches",
    )


def group_embedding_duplicates(
    embeddings: DataFrame, settings: EmbeddingSettings = EmbeddingSettings()
) -> DataFrame:
    """Group the near-duplicates in ``embeddings(vec_id, embedding, label)``; other columns are ignored.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows linked directly),
    ``component_id`` (the lowest id in the row's connected component) and ``kept`` (whether those two ids are equal).
    Every link is verified in double precision; use ``measure_recall`` to estimate how many were missed.

    Only vectors of equal label and length are compared. A row is never linked if its label is null, or if its vector
    is null, empty, zero or has a null or non-finite component. A row with a null id is also never linked, and its
    ``component_id`` and ``kept`` are null. Repeated rows count as duplicates of each other. Empty input gives an
    empty result. Exact duplicates need no comparisons. Counting the links within a group of near-duplicates is
    quadratic in the group size, and is distributed across the cluster.
    """
    rows = _with_vector_hashes(embeddings)
    aggregates = (
        F.min("vec_id").alias("first"),
        count("*").alias("copies"),
        first("vector").alias("vector"),
    )
    classes = (
        rows.filter("node IS NOT NULL")
        .groupBy("node", "check", "space", "size")
        .agg(*aggregates)
    )
    classes = materialize(classes, "vector-classes")
    index = _fit_index(classes, settings)
    matches = (
        _find_matches(classes, index, settings)
        if index
        else empty_table(rows.sparkSession, MATCH_SCHEMA)
    )
    summaries = summarize_duplicate_classes(
        classes.select("node", "check", "first", "copies"), matches
    )
    joined = join_lookup(rows, summaries, ["node", "check"], "left", salt_by=["vec_id"])
    result = joined.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(first, vec_id) AS component_id",
    )
    return result.withColumn("kept", col("vec_id") == col("component_id"))


def measure_recall(
    embeddings: DataFrame,
    groups: DataFrame,
    settings: EmbeddingSettings = EmbeddingSettings(),
    id_stride: int = 20,
) -> float:
    """Return the link recall of ``groups`` on rows whose id is divisible by ``id_stride``; 1 if they have no links.

    The ground truth is a tiled brute-force comparison of those rows with all rows of the same label.
    """

    def count_tile_links(indexed: pa.Table, queries: pa.Table) -> pa.Table:
        n_links = 0
        if indexed.num_rows and queries.num_rows:
            indexed_vectors = _to_unit_matrix(indexed["vector"])
            query_vectors = _to_unit_matrix(queries["vector"])
            blocks = np.array_split(
                query_vectors,
                1 + len(query_vectors) * len(indexed_vectors) // _COSINES_AT_ONCE,
            )
            n_links = sum(
                int(np.count_nonzero(block @ indexed_vectors.T >= settings.threshold))
                for block in blocks
            )
        return pa.table({"n_links": [n_links]})

    valid_rows = _with_vector_hashes(embeddings).filter("node IS NOT NULL")
    rows = valid_rows.selectExpr("space AS shard", "vec_id AS node", "size", "vector")
    queries = rows.filter(col("node") % id_stride == 0)
    n_matches = (
        search_tiles(
            rows, queries, count_tile_links, "n_links long", settings.tile_size
        )
        .agg(F.sum("n_links"))
        .first()[0]
    )
    true_links = (n_matches or 0) - queries.count()
    found_links = (
        groups.filter(col("vec_id") % id_stride == 0).agg(F.sum("n_links")).first()[0]
    )
    return found_links / true_links if true_links > 0 else 1.0
