"""Joins, aggregations and partitioning helpers that handle data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    lit,
    median,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
)

from marketsignals.sources.scratch import materialize

MAX_BROADCAST_BYTES = 16 << 20
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_KEYS = 100_000
ROWS_PER_SALT = 50_000
STREAM_SALTS = 32
GROUP_SALTS = 1024
MAX_VALUES_PER_MEDIAN = 1_000_000
# Spark's default minimum file split size.
SMALL_INPUT_BYTES_PER_CORE = 4 << 20

_MIN_BYTES_PER_TASK = 256 << 10
_SAMPLES_PER_SALT = 2_000
_MAX_MEASURED_BYTES = 64 << 20
_UNKNOWN_BYTES = (1 << 63) - 1


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the stored size of the sources of ``df`` without running it. Unknown sizes count as very large."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` is within ``MAX_BROADCAST_ROWS`` and, serialized as text, ``MAX_BROADCAST_BYTES``.

    Rows are measured directly because compressed files understate their size and in-memory tables have no known
    size. A table derived from much larger files is rejected without a scan; materialize it first if it may be small.
    """
    if _MAX_MEASURED_BYTES < estimate_input_bytes(df) < _UNKNOWN_BYTES:
        return False
    row_bytes = octet_length(struct("*").cast("string"))
    row_count, total_bytes = (
        df.select(row_bytes.alias("size")).agg(count("*"), F.sum("size")).first()
    )
    return row_count <= MAX_BROADCAST_ROWS and (total_bytes or 0) < MAX_BROADCAST_BYTES


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``ValueError`` if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit:,} {description}")
    return rows


def repartition_small_input(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input before expensive work, round-robin or by ``keys`` with bounded group sizes.

    Spark sizes tasks by bytes, so a few megabytes go to one task regardless of the cost per row. Inputs
    that are large enough to use every core are returned unchanged, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    input_bytes = 0 if df.isStreaming else estimate_input_bytes(df)
    n_tasks = min(cores, input_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(n_tasks, *keys)
        if n_tasks > 1 and input_bytes <= cores * SMALL_INPUT_BYTES_PER_CORE
        else df
    )


def _with_salt(rows: DataFrame, salt_by: Sequence[str], salts: int) -> DataFrame:
    return rows.withColumn("_salt", pmod(F.hash(*salt_by), lit(salts)))


def estimate_hot_key_salts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys with over ``ROWS_PER_SALT`` rows and the number of salt buckets (``_salts``) each needs.

    Salting affects the plan but not the result, so counts are estimated from a sample. Only the ``MAX_BROADCAST_KEYS``
    largest keys are returned. Any other key has too small a share of the rows to skew a shuffle.
    """
    samples_per_salt = min(ROWS_PER_SALT, _SAMPLES_PER_SALT)
    sampled = rows.select(*keys).sample(samples_per_salt / ROWS_PER_SALT, seed=0)
    salt_counts = sampled.groupBy(*keys).agg(
        ceil(count("*") / samples_per_salt).cast("int").alias("_salts")
    )
    hot_keys = (
        salt_counts.filter("_salts > 1")
        .orderBy(desc("_salts"))
        .limit(MAX_BROADCAST_KEYS)
    )
    return rows.sparkSession.createDataFrame(hot_keys.toArrow(), hot_keys.schema)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    salt_by: Sequence[str],
) -> DataFrame:
    """Run a shuffle join, salting the hot keys of ``rows`` with a hash of the ``salt_by`` columns.

    Only lookup rows with hot keys are replicated, once per salt bucket. The keys of ``rows`` are counted first;
    a stream cannot be counted, so all its keys get ``STREAM_SALTS`` buckets.
    """
    if rows.isStreaming:
        rows, lookup = (
            df.withColumn("_salts", lit(STREAM_SALTS)) for df in (rows, lookup)
        )
    else:
        hot_keys = broadcast(
            estimate_hot_key_salts(rows, on).select(struct(*on).alias("_hot"), "_salts")
        )
        is_hot = struct(*on) == col("_hot")
        rows, lookup = (
            df.join(hot_keys, is_hot, "left").drop("_hot").fillna({"_salts": 1})
            for df in (rows, lookup)
        )
    salted = rows.withColumn("_salt", pmod(F.hash(*salt_by), col("_salts"))).drop(
        "_salts"
    )
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), col("_salts") - 1))
    ).drop("_salts")
    return salted.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    salt_by: Sequence[str],
) -> DataFrame:
    """Run an inner, left, semi or anti join on a key that may be skewed in ``rows``.

    The lookup is broadcast if it passes ``fits_broadcast``; otherwise this falls back to ``salted_join``.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(on), how)
    return salted_join(rows, lookup, on, how, salt_by=salt_by)


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    salt_by: Sequence[str],
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row, like a window partitioned by non-null ``keys``.

    A window sends a whole group to one task. This uses map-side aggregation instead, and joins the result
    back once per salt bucket used by the group. Groups that fail ``having`` get nulls.
    ``rows`` is read twice, so it should be cheap to compute or materialized.
    """
    salted = _with_salt(rows, salt_by, GROUP_SALTS)
    groups = salted.groupBy(*keys).agg(*aggregates, collect_set("_salt").alias("_salt"))
    if having is not None:
        groups = groups.filter(having)
    return salted.join(
        groups.withColumn("_salt", explode("_salt")), [*keys, "_salt"], "left"
    ).drop("_salt")


def split_crowded(
    rows: DataFrame, keys: Sequence[str], limit: int, size: Column | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups within ``limit`` and oversized groups (None if there are none).

    Group size is the sum of ``size``, or the row count by default. This runs one aggregation and guards
    every step that processes a whole group of articles or URLs in one task.
    """
    group_size = count("*") if size is None else F.sum(size)
    oversized_keys = (
        rows.groupBy(*keys)
        .agg(group_size.alias("_total"))
        .filter(col("_total") > limit)
        .select(*keys)
    )
    collected_keys = oversized_keys.limit(MAX_BROADCAST_KEYS + 1).toArrow()
    if collected_keys.num_rows == 0:
        return rows, None
    if collected_keys.num_rows <= MAX_BROADCAST_KEYS:
        oversized_keys = broadcast(
            rows.sparkSession.createDataFrame(collected_keys, oversized_keys.schema)
        )
    else:
        oversized_keys = materialize(oversized_keys, "crowded-keys")
    return rows.join(oversized_keys, list(keys), "left_anti"), rows.join(
        oversized_keys, list(keys), "left_semi"
    )


def _partition_by_range(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition, sort and materialize rows with their partition ID (``_range``) and position (``_place``).

    A row's partition depends only on its values, so a task retry cannot drop or duplicate it.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = sorted_df.withColumns(
        {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
    )
    return materialize(indexed, "ranges")


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a 1-based ``row_no`` within non-null ``keys``, without sending a whole group to one task.

    Rows are range-partitioned and offset by the group's row count in earlier partitions. Rows that tie on ``order``
    share a partition, so end ``order`` with a tiebreaker if many ties are possible.
    """
    indexed = _partition_by_range(rows, [*keys, *order])
    range_stats = indexed.groupBy(*keys, "_range").agg(
        count("*").alias("_rows"), F.max("_place").alias("_last")
    )
    running_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_range"))
    offsets = range_stats.select(
        *keys, "_range", (running_count - col("_last")).alias("_offset")
    )
    joined = indexed.join(materialize(offsets, "offsets"), [*keys, "_range"])
    return joined.select(
        *rows.columns, (col("_place") + col("_offset")).alias("row_no")
    )


def with_exclusive_prefix_sum(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], size: Column
) -> DataFrame:
    """Add ``size_before``, the sum of ``size`` over the group's earlier rows, partitioned as in ``with_row_number``."""
    indexed = _partition_by_range(rows.withColumn("_size", size), [*keys, *order])

    def exclusive_sum(partition_cols: Sequence[str], order_col: str) -> Column:
        return F.sum("_size").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - col("_size")

    totals = indexed.groupBy(*keys, "_range").agg(F.sum("_size").alias("_size"))
    offsets = materialize(
        totals.select(*keys, "_range", exclusive_sum(keys, "_range").alias("_offset")),
        "offsets",
    )
    size_before = col("_offset") + exclusive_sum([*keys, "_range"], "_place")
    return indexed.join(offsets, [*keys, "_range"]).select(
        *rows.columns, size_before.alias("size_before")
    )


def compute_exact_medians(
    rows: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Compute the exact ``median`` of a non-null column per group.

    Spark's built-in median holds a whole group in memory, so oversized groups use ``with_row_number`` instead.
    Any other columns of ``rows`` act as tiebreakers that spread equal values across tasks.
    """
    small_groups, oversized_groups = split_crowded(rows, keys, MAX_VALUES_PER_MEDIAN)
    medians = small_groups.groupBy(*keys).agg(median(column).alias("median"))
    if oversized_groups is None:
        return medians
    numbered = with_row_number(
        oversized_groups, keys, [column, *rows.drop(*keys, column).columns]
    )
    group_sizes = numbered.groupBy(*keys).agg(count("*").alias("size"))
    median_ranks = group_sizes.select(
        *keys, expr("explode(array((size + 1) DIV 2, size DIV 2 + 1)) AS row_no")
    )
    return medians.union(
        numbered.join(median_ranks, [*keys, "row_no"]).groupBy(*keys).agg(avg(column))
    )
