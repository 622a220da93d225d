import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import col, expr, lit

from marketsignals.functions.stats import regression_metrics
from marketsignals.jobs.study import ModelStore
from marketsignals.operators import pooled
from marketsignals.operators.regression import ModelSpec, fit_ols, fit_least_squares
from marketsignals.operators.splits import split_train_test, with_stable_split
from marketsignals.settings import StudySettings
from marketsignals.sources.tables import MissingColumnsError
from tests.builders import make_daily_bars
from tests.support import make_df, values

LINEAR_SPEC = ModelSpec("line", ("x", "twice", "flat"), sample="all")


@pytest.fixture(scope="module")
def line(spark):
    """Return y = 3 + 5x data with a collinear and a constant feature. Symbol A has enough rows to fit; B does not."""
    bars = [
        *make_daily_bars("2023-01-01", range(9)),
        *make_daily_bars("2023-01-01", range(3), symbol="B"),
    ]
    column_exprs = [
        "close_price AS x",
        "2 * x AS twice",
        "0.1D AS flat",
        "3 + 5 * x AS y",
    ]
    return make_df(spark, "price_bars", bars).selectExpr(
        "symbol", "trade_date", *column_exprs, "'train' AS split_all"
    )


def test_collinear_features_get_minimum_norm_coefficients(line):
    expected = {"x": 1, "twice": 2, "flat": 0}
    (model,) = fit_ols(line, [LINEAR_SPEC], "y").collect()
    assert (model.symbol, model.train_rows, model.intercept) == (
        "A",
        9,
        pytest.approx(3),
    )
    assert model.coefficients == pytest.approx(expected)
    moments = pooled.compute_column_moments(line, [*LINEAR_SPEC.features, "y"])
    assert pooled.solve_least_squares(
        moments, LINEAR_SPEC.features, "y"
    ) == pytest.approx({"intercept": 3, **expected})


@settings(database=None, deadline=None, derandomize=True)
@given(
    arrays(np.int64, (12, 5), elements=st.integers(-3, 3)),
    st.sampled_from([0.0, 0.1, 5_000.3]),
)
def test_least_squares_matches_pseudoinverse_at_any_price_level(matrix, price_level):
    features = matrix[:, :4].astype(float)
    target = matrix[:, 4].astype(float)
    intercept, slopes = fit_least_squares(features + price_level, target)
    expected = np.linalg.pinv(features - features.mean(axis=0), rcond=1e-10) @ (
        target - target.mean()
    )
    np.testing.assert_allclose(slopes, expected, atol=1e-7)
    assert (
        intercept + (features + price_level) @ slopes - target
    ).sum() == pytest.approx(0, abs=1e-6)


def test_regression_metrics(spark):
    cases = {
        "usual": ([1, 2, 3, 4], [1, 2, 2, 5]),
        "worse than the mean": ([1, 3], [3, 1]),
        "one row": ([1], [1]),
        "constant and hit": ([0.1] * 3, [0.1] * 3),
        "constant and missed": ([2, 2], [2, 4]),
    }
    rows = [
        (name, *pair)
        for name, series in cases.items()
        for pair in zip(*series, strict=True)
    ]
    metrics = regression_metrics("actual", "predicted")
    metrics_df = (
        make_df(spark, "name string, actual double, predicted double", rows)
        .groupBy("name")
        .agg(*metrics.values())
    )
    assert {row[0]: row[1:] for row in metrics_df.collect()} == {
        "usual": pytest.approx((0.6, 0.5, 0.5**0.5, 0.5)),
        "worse than the mean": (-3, 4, 2, 2),
        "one row": (None, 0, 0, 0),
        "constant and hit": (1, 0, 0, 0),
        "constant and missed": (0, 2, 2**0.5, 1),
    }


def test_split_has_exact_test_size_and_is_deterministic_per_seed(spark):
    test_sizes = {"1": 1, "35": 7, "231": 47}
    bars_df = make_df(
        spark,
        "price_bars",
        [
            row
            for n in test_sizes
            for row in make_daily_bars("2023-01-01", range(int(n)), symbol=n)
        ],
    )

    def get_test_rows(df, seed):
        split_df = split_train_test(
            df, {"any": ["close_price"]}, StudySettings(seed=seed)
        )
        return values(split_df.filter("split_any = 'test'"), "symbol", "trade_date")

    test_rows = get_test_rows(bars_df, 42)
    assert {
        size: [symbol for symbol, _ in test_rows].count(size) for size in test_sizes
    } == test_sizes
    assert (
        get_test_rows(bars_df.repartition(5), 42)
        == test_rows
        != get_test_rows(bars_df, 43)
    )


def test_permutation_split_matches_numpy(spark):
    bars = [
        *make_daily_bars("2023-01-01", range(-2, 10)),
        *make_daily_bars("2023-06-01", range(230), symbol="B"),
    ]
    bars_df = make_df(spark, "price_bars", bars).withColumn(
        "x", expr("IF(close_price >= 0, close_price, NULL)")
    )
    split_df = split_train_test(
        bars_df, {"any": ["x"]}, StudySettings(shuffle="permutation")
    )
    b_test_indices = sorted(np.random.RandomState(42).permutation(214)[:43])
    expected = [("A", 1), ("A", 8), *(("B", i) for i in b_test_indices)]
    assert values(split_df.filter("split_any = 'test'"), "symbol", "x") == expected


def test_stable_split_is_unaffected_by_filtering_and_repartitioning(spark):
    bars = [
        row
        for symbol in "ABCDEFGH"
        for row in make_daily_bars("2023-01-01", range(396), symbol=symbol)
    ]
    bars_df = make_df(spark, "price_bars", bars)
    split_df = with_stable_split(bars_df)
    counts = dict(values(split_df.groupBy("split").count(), "split", "count"))
    assert counts["holdout"] == 8 * 31
    assert counts["test"] == pytest.approx(0.2 * 8 * 365, abs=1.6 * (8 * 365) ** 0.5)
    assert (
        with_stable_split(bars_df.filter("close_price % 3 = 0").repartition(3))
        .exceptAll(split_df)
        .isEmpty()
    )


def test_model_store_overwrites_only_given_symbols_and_validates_features(
    spark, line, tmp_path
):
    store = ModelStore(spark, str(tmp_path))
    store.save(fit_ols(line, [ModelSpec("old", ("x",), "all")], "y"))
    store.save(fit_ols(line, [LINEAR_SPEC], "y"))
    assert values(store.read(), "symbol", "model") == [("A", "line"), ("B", "old")]
    holdout_df = line.withColumns(
        {"split_all": lit("holdout"), "close_price": col("y")}
    )
    assert (
        store.score(holdout_df)
        .filter("abs(predicted_close - close_price) < 1e-9")
        .count()
        == 12
    )
    with pytest.raises(MissingColumnsError, match="twice"):
        store.score(holdout_df.drop("twice"))
