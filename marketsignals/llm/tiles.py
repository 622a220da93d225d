"""Cogroup queries with the index shards they search, splitting large shards into tiles to bound task size."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, lit, pmod, sequence

from marketsignals.operators.skew import join_lookup
from marketsignals.sources.scratch import materialize


def search_tiles(
    index_df: DataFrame,
    queries_df: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    max_size: int,
) -> DataFrame:
    """Run ``search_fn(index, queries)`` per tile, pairing each query with each index row in its shard exactly once.

    Both inputs must have ``shard``, ``node`` and ``size`` columns, and both are read twice. If a side's total size
    in a shard exceeds ``max_size``, it is hash-partitioned by ``node``, and each pair of index and query partitions
    (a tile) is searched in a separate call. This spreads a skewed shard across the cluster as many bounded tiles.
    """
    sides = {"_row": index_df, "_column": queries_df}
    rows, columns = (
        df.groupBy("shard").agg(
            ceil(F.sum("size") / max_size).cast("int").alias(f"{axis}s")
        )
        for axis, df in sides.items()
    )
    splits_df = materialize(
        rows.filter("_rows > 1").join(columns.filter("_columns > 1"), "shard", "full"),
        "tile-cuts",
    )

    def assign_tiles(axis: str, other_axis: str) -> DataFrame:
        df = join_lookup(
            sides[axis], splits_df, ["shard"], "left", salt_by=["node"]
        ).fillna(1, ["_rows", "_columns"])
        df = df.withColumn(axis, pmod(F.hash("node"), col(f"{axis}s")))
        df = df.withColumn(
            other_axis, explode(sequence(lit(0), col(f"{other_axis}s") - 1))
        )
        return df.select(
            *(col(name).alias(name) for name in (*sides[axis].columns, *sides))
        )

    keys = ("shard", *sides)
    cogrouped = (
        assign_tiles("_row", "_column")
        .groupBy(*keys)
        .cogroup(assign_tiles("_column", "_row").groupBy(*keys))
    )
    return cogrouped.applyInArrow(lambda left, right: search_fn(left, right), schema)
