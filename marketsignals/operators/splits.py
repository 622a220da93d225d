"""Split each symbol's trading days into train, test and holdout sets, independently of partitioning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit, pmod, when, xxhash64

from marketsignals.operators.rows import explode_variants, is_complete
from marketsignals.settings import DEFAULT_STUDY, StudySettings

_HASH_BUCKETS = 1 << 30
_SPLIT_PREFIX = "split_"


def split_column(sample: str) -> str:
    """Return the name of the split column for a feature set or other sample."""
    return f"{_SPLIT_PREFIX}{sample}"


def split_periods(is_test: Column, settings: StudySettings) -> Column:
    """Label rows ``holdout`` in the holdout period, ``test`` or ``train`` in the fit period, and null elsewhere."""
    fit_split = when(is_test, "test").otherwise("train")
    return when(settings.holdout.contains("trade_date"), "holdout").when(
        settings.fit.contains("trade_date"), fit_split
    )


def _permuted_index(index: Column, total: Column, seed: int) -> Column:
    """Return the new position of the row at ``index`` after a seeded permutation of ``total`` rows."""

    @arrow_udf("bigint")
    def permute_indices(indices: pa.Array, totals: pa.Array) -> pa.Array:
        original = indices.to_numpy()
        sizes = totals.to_numpy()
        permuted = original.copy()
        for size in np.unique(sizes):
            mask = (sizes == size) & (original < size)
            permuted[mask] = np.argsort(np.random.RandomState(seed).permutation(size))[
                original[mask]
            ]
        return pa.array(permuted)

    return permute_indices(index, total)


def split_train_test(
    df: DataFrame,
    feature_sets: Mapping[str, Sequence[str]],
    settings: StudySettings = DEFAULT_STUDY,
) -> DataFrame:
    """Add ``split_<name>`` for every feature set; it is null where any of the set's features is null.

    A symbol's n complete rows in the fit period are shuffled, by default by the MD5 of ``seed|symbol|date``,
    and exactly the first ``ceil(n * test_fraction)`` become test rows. All feature sets share one sort.
    """
    by_hash = settings.shuffle == "hash"
    sort_key = expr(
        f"md5(concat_ws('|', '{settings.seed}', symbol, string(trade_date)))"
        if by_hash
        else "trade_date"
    )
    # In binary floating point 100 * 0.07 exceeds 7, which would produce an extra test row.
    test_fraction = lit(Decimal(str(settings.test_fraction)))
    window_sql = "PARTITION BY symbol ORDER BY _draw, trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND"
    period = split_periods(lit(False), settings)
    periods = {
        split_column(name): when(is_complete(features), period)
        for name, features in feature_sets.items()
    }
    splits = {}
    for split in periods:
        index, total = (
            expr(f"count_if({split} = 'train') OVER ({window_sql} {frame_end})")
            for frame_end in ("1 PRECEDING", "UNBOUNDED FOLLOWING")
        )
        is_test = (
            index if by_hash else _permuted_index(index, total, settings.seed)
        ) < total * test_fraction
        splits[split] = when(expr(f"{split} = 'train'") & is_test, "test").otherwise(
            col(split)
        )
    return (
        df.withColumns({"_draw": sort_key, **periods}).withColumns(splits).drop("_draw")
    )


def unpivot_splits(df: DataFrame) -> DataFrame:
    """Unpivot ``split_train_test`` output to one row per input row and ``feature_set`` with a non-null ``split``."""
    names = [
        column.removeprefix(_SPLIT_PREFIX)
        for column in df.columns
        if column.startswith(_SPLIT_PREFIX)
    ]
    variants = (
        {"feature_set": lit(name), "split": col(split_column(name))} for name in names
    )
    return df.select("*", explode_variants(variants)).dropna(subset=["split"])


def with_stable_split(
    bars: DataFrame, settings: StudySettings = DEFAULT_STUDY
) -> DataFrame:
    """Add a hash-based ``split`` that stays stable as data is added. The test fraction is only approximate."""
    bucket = pmod(xxhash64(lit(settings.seed), "symbol", "trade_date"), _HASH_BUCKETS)
    return bars.withColumn(
        "split",
        split_periods(bucket < settings.test_fraction * _HASH_BUCKETS, settings),
    )
