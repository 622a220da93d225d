import numpy as np
import pandas as pd
import pytest

from marketsignals.operators.series import WindowSizes, with_rolling_features
from tests.support import assert_same_rows


def reference_recurrence(pdf: pd.DataFrame, window_sizes: WindowSizes) -> pd.DataFrame:
    series = pdf.groupby("name")["x"]
    expected = pdf.assign(row_no=series.cumcount() + 1)
    for lag in window_sizes.lags:
        expected[f"lag_{lag}"] = series.shift(lag)
    for size in window_sizes.windows:
        expected[f"sma_{size}"] = (
            series.rolling(size).apply(np.mean, raw=True).droplevel(0)
        )
    for span in window_sizes.spans:
        expected[f"ema_{span}"] = (
            series.ewm(span=span, adjust=False).mean().droplevel(0)
        )
    return expected


def random_series(**lengths: int) -> pd.DataFrame:
    rng = np.random.default_rng(5)
    frames = [
        pd.DataFrame({"name": name, "t": range(n), "x": rng.normal(5, 9, n)})
        for name, n in lengths.items()
    ]
    return pd.concat(frames, ignore_index=True)


@pytest.mark.parametrize(
    ("horizons", "length", "max_rows"),
    [
        (WindowSizes(), 1_100, 1_100),
        (WindowSizes(), 9_000, None),
        (WindowSizes(lags=(1, 500), windows=(3, 450), spans=(2, 300)), 3_000, None),
    ],
    ids=["one block", "many blocks", "memory longer than a block"],
)
def test_rolling_features_match_pandas_reference(spark, horizons, length, max_rows):
    series_pdf = random_series(long=length, short=7, single=1)
    unordered_df = spark.createDataFrame(series_pdf.sample(frac=1, random_state=1))
    features_df = with_rolling_features(
        unordered_df,
        "x",
        keys=["name"],
        order=["t"],
        horizons=horizons,
        max_rows=max_rows,
    )
    expected = reference_recurrence(series_pdf, horizons)
    assert_same_rows(
        features_df.select(*expected.columns), expected, rtol=1e-11, atol=1e-11
    )


def test_ema_decays_early_outlier_across_blocks_without_resetting(spark):
    series_pdf = random_series(long=7_000)
    series_pdf.loc[3, "x"] = 1e290
    features_df = with_rolling_features(
        spark.createDataFrame(series_pdf), "x", keys=["name"], order=["t"]
    )
    columns = ["t", "ema_10", "ema_20"]
    assert_same_rows(
        features_df.select(columns),
        reference_recurrence(series_pdf, WindowSizes())[columns],
    )
