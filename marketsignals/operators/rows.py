"""Row-level DataFrame helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, expr, inline, row_number, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def explode_variants(variants: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator for ``select`` that explodes each row into one row per mapping of column names to values."""
    return inline(
        array(
            *(
                struct(*(value.alias(name) for name, value in row.items()))
                for row in variants
            )
        )
    )


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, evaluating expensive expressions only once before a filter or explode.

    Spark inlines a projection into each predicate that references it, and defers it into the loop of a later
    explode, so a parse could run many times per row. The single-row generator used here prevents both.
    """
    return df.select(
        *(name for name in df.columns if name not in columns),
        explode_variants([columns]),
    )


def is_complete(columns: Iterable[str]) -> Column:
    """Return a predicate that is true when all the columns are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    For ``n`` up to 1,000 Spark also applies the limit map-side, so a hot key shuffles at most
    ``n`` rows per task.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= n)


def keep_first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by`` (``dropDuplicates`` keeps an arbitrary row)."""
    return top_n_per_group(df, keys, order_by, 1, "_rank").drop("_rank")
