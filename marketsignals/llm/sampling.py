"""Fold assignment and size-limited sampling for model training."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    map_from_arrays,
    pmod,
    xxhash64,
)

from marketsignals.operators.skew import collect_bounded

MAX_SAMPLE_BYTES = 48 << 20
MAX_STRATA = 1000

_HASH_RANGE = 1 << 53


def in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``of``, is ``fold``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def sample_rows(
    df: DataFrame, key_cols: Sequence[str], max_rows: int, stratum: Column | None = None
) -> DataFrame:
    """Downsample ``df`` to about ``max_rows`` rows by hashing ``key_cols``, with an equal quota per stratum.

    The sample is independent of partitioning. Sorting by the added ``turn`` column interleaves the strata.
    """
    stratum_hash = xxhash64(lit(0) if stratum is None else stratum)
    sizes = dict(
        collect_bounded(df.groupBy(stratum_hash).count(), MAX_STRATA, "classes")
    )
    size_map = map_from_arrays(
        *(
            lit(list(items)).cast("array<long>")
            for items in (sizes.keys(), sizes.values())
        )
    )
    sort_key = (
        pmod(xxhash64(*key_cols), lit(_HASH_RANGE))
        / _HASH_RANGE
        * size_map[stratum_hash]
    )
    return df.withColumn("turn", sort_key).filter(
        col("turn") < max_rows / max(len(sizes), 1)
    )


def collect_sample(
    df: DataFrame, max_rows: int, row_bytes: Column, max_bytes: int = MAX_SAMPLE_BYTES
) -> pa.Table:
    """Collect whole rows from ``sample_rows`` in ``turn`` order until ``max_rows`` or ``max_bytes`` is reached."""
    limited_df = df.orderBy("turn").limit(max_rows)
    preceding_rows = Window.orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    sized_df = limited_df.withColumn(
        "_before", coalesce(F.sum(row_bytes).over(preceding_rows), lit(0))
    )
    return (
        sized_df.filter(col("_before") < max_bytes)
        .drop("_before")
        .toArrow()
        .sort_by("turn")
        .combine_chunks()
    )
