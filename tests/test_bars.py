import math

import pytest

from marketsignals.jobs.prices import PriceStore, quarantine_invalid_bars
from marketsignals.operators import bars
from marketsignals.settings import Period
from tests.builders import make_bar, make_daily_bars, make_revision
from tests.support import assert_same_rows, parse_date, make_df, values


def test_features_exclude_duplicates_missing_closes_and_prior_years(spark):
    duplicate_bar = make_bar(
        "2023-01-05", 11.0, open_price=12.0, high_price=13.0, low_price=10.0, volume=0
    )
    rows = [
        make_bar("2023-01-09", 13.0, high_price=math.inf, volume=3_000_000_000),
        *(duplicate_bar, duplicate_bar),
        make_bar("2023-01-04", math.nan),
        make_bar("2023-01-03", 10.0, open_price=None),
        make_bar("2022-12-30", 99.0),
    ]
    features_df = bars.compute_price_features(make_df(spark, "price_bars", rows))
    assert values(
        features_df, "close_price", *bars.BASE_FEATURES, "close_lag_1", "sma_10"
    ) == [
        (10.0, None, 0.0, None, 0.0, None, None),
        (11.0, 1.0, 3.0, -1.0, 9.0, 10.0, None),
        (13.0, 0.0, None, None, None, 11.0, None),
    ]
    assert values(features_df, "ema_10") == pytest.approx([10, 112 / 11, 1294 / 121])


def test_multi_year_period_produces_same_features_as_default(spark):
    bars_df = make_df(
        spark,
        "price_bars",
        make_daily_bars("2023-01-01", [10 + i % 17 for i in range(300)]),
    )
    decade_df = bars.compute_price_features(
        bars_df, Period.parse("2020-01-01/2030-01-01")
    )
    columns = list(bars.PRICE_FEATURE_COLUMNS)
    assert_same_rows(
        decade_df.select(columns), bars.compute_price_features(bars_df).select(columns)
    )


def test_audits_and_quarantines_invalid_bars(spark, tmp_path):
    rows = [
        *[make_bar("2023-01-02", 10.0, volume=0)] * 3,
        make_bar("2023-01-04", 10.0, high_price=9.0, open_price=math.nan),
        make_bar("2023-01-06", 0.0, volume=-1),
        *make_daily_bars("2023-01-01", [5, 5, 5], symbol="B"),
    ]
    audit_df = quarantine_invalid_bars(
        make_df(spark, "price_bars", rows), str(tmp_path / "faulty")
    )
    assert values(audit_df, "symbol", *audit_df.columns[3:]) == [
        ("A", 3, 2, 1, 1, 2, 1),
        ("B", 3, 0, 0, 0, 0, 0),
    ]
    assert values(spark.read.parquet(str(tmp_path / "faulty")), "reasons") == [
        ["incomplete", "high_below_low", "outside_range"],
        ["price_not_positive", "negative_volume"],
    ]


@pytest.mark.parametrize("order", ["ab", "baab"])
def test_revision_upserts_are_idempotent_and_order_independent(spark, tmp_path, order):
    batches = {
        "a": [
            make_revision(1, "2023-01-03", 31.0, "2024-03-02", open_price=None),
            make_revision(2, "2023-01-09", 90.0),
        ],
        "b": [
            make_revision(3, "2023-01-03", 32.0),
            make_revision(4, "2023-01-09", 91.0),
            make_revision(5, "2023-01-01", math.nan),
        ],
    }
    store = PriceStore(spark, str(tmp_path))
    initial_bars = [
        *make_daily_bars("2023-01-01", [1, 2, 3, 4]),
        make_bar("2023-01-01", 7.0, symbol="B"),
    ]
    store.initialize(make_df(spark, "price_bars", initial_bars))
    store.refresh_features()
    for i, batch_name in enumerate(order):
        store.apply_revisions(
            f"{batch_name}{i}", make_df(spark, "bar_revisions", batches[batch_name])
        )
        if i != 0:
            store.refresh_features()

    revised_df = store.bars.read().filter("outcome != 'kept'")
    assert values(
        revised_df, "revision_id", "open_price", "close_price", "outcome"
    ) == [
        (1, None, 31.0, "updated"),
        (4, 91.0, 91.0, "inserted"),
    ]
    assert values(store.rejected.read(), "revision_id") == [5]
    recomputed_df = bars.compute_price_features(store.bars.read()).select(
        *bars.PRICE_FEATURE_COLUMNS
    )
    assert_same_rows(store.read_features().drop("stale_from"), recomputed_df)
    assert set(values(store.read_features(), "symbol", "stale_from")) == {
        ("A", parse_date("2023-01-03")),
        ("B", None),
    }
    rewritten_df = spark.read.parquet(str(tmp_path / "features" / "*-changes-*"))
    assert values(rewritten_df, "close_price") == [4.0, 31.0, 91.0]
