"""Tests that compare each per-symbol model with a reference NumPy least-squares fit."""

import json

import numpy as np
import pandas as pd
import pytest

from marketsignals.plans import prices_sql, sentiment_sql, study, study_sql, text
from tests.support import with_edge_case_tables, assert_same_rows, parse_date, run_sql

pytestmark = with_edge_case_tables

BAR_KEYS = ["symbol", "trade_date"]
BASE_FEATURES = [
    "open_close_diff",
    "high_low_range",
    "volume_change_pct",
    "squared_high_low_range",
]
COUNT_FEATURES = ["article_count", "article_count_lag_1"]
PRICE_FEATURES = {
    kind: [*BASE_FEATURES, "close_lag_1", "close_lag_5", f"{kind}_10", f"{kind}_20"]
    for kind in ("sma", "ema")
}
NEWS_FEATURES = {
    "tfidf": [
        *COUNT_FEATURES,
        *(f"tfidf_feature_{component}" for component in range(1, 11)),
    ]
} | {
    scorer: [
        *COUNT_FEATURES,
        *(f"{scorer}_{stat}" for stat in ("avg", "max", "min", "avg_lag_1")),
    ]
    for scorer in ("polarity", "compound")
}
MODEL_FEATURES = (
    {"base": BASE_FEATURES}
    | PRICE_FEATURES
    | {
        f"{news}_{kind}": PRICE_FEATURES[kind] + NEWS_FEATURES[news]
        for news in NEWS_FEATURES
        for kind in PRICE_FEATURES
    }
)
HOLDOUT_START = parse_date("2024-01-01")


def assert_close(actual, expected):
    assert_same_rows(actual, expected[actual.columns], rtol=1e-7, atol=1e-7)


def fit(rows, features, target="close_price"):
    x = rows[features].to_numpy(float)
    y = rows[target].to_numpy()
    slopes = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=1e-11)[0]
    return pd.Series(
        [y.mean() - x.mean(axis=0) @ slopes, *slopes], ["intercept", *features]
    )


def predict(rows, coefficients):
    return rows.assign(intercept=1.0)[coefficients.index] @ coefficients


def reference_metrics(actual, predicted):
    mse = ((actual - predicted) ** 2).mean()
    mae = (actual - predicted).abs().mean()
    r2 = 1 - mse / actual.var(ddof=0) if actual.nunique() > 1 else float(mse < 1e-12)
    return {
        "rows": len(actual),
        "r2": r2 if len(actual) > 1 else np.nan,
        "mse": mse,
        "rmse": mse**0.5,
        "mae": mae,
    }


@pytest.fixture(scope="module")
def days(spark, tables, database):
    prices, news, splits = (
        run_sql(database, statement).to_pandas()
        for statement in (
            prices_sql.PRICE_FEATURES,
            sentiment_sql.BARS_WITH_SENTIMENT,
            study_sql.MODEL_ROW_SPLITS,
        )
    )
    text_features = text.bars_with_text_features(spark, tables).toArrow().to_pandas()
    split_labels = splits.pivot(
        index=BAR_KEYS, columns="feature_set", values="split"
    ).reset_index()
    merged = (
        prices.merge(news)
        .merge(text_features)
        .merge(split_labels, how="left")
        .sort_values(BAR_KEYS)
    )
    assert len(merged) == len(prices)
    return merged


@pytest.fixture(scope="module")
def expected(days):
    """Return the reference coefficients, predictions and metrics for all nine models."""
    coefficients, predictions, metrics = [], [], []
    for symbol, rows in days.groupby("symbol"):
        for model_no, (model, features) in enumerate(MODEL_FEATURES.items(), start=1):
            rows = rows.assign(split=rows[model.split("_")[-1]], model=model)
            train = rows[rows.split == "train"]
            eval_rows = rows[rows.split.isin(["test", "holdout"])]
            if len(train) <= len(features):
                continue
            key = {
                "symbol": symbol,
                "model": model,
                "model_no": model_no,
                "train_rows": len(train),
            }
            fitted = fit(train, features)
            coefficients += [
                key | {"term": term, "coefficient": value}
                for term, value in fitted.items()
            ]
            predictions.append(
                eval_rows.assign(predicted_close=predict(eval_rows, fitted))
            )
            metrics.append(dict(key))
            for split in ("test", "holdout"):
                split_rows = predictions[-1][eval_rows.split == split]
                split_metrics = reference_metrics(
                    split_rows.close_price, split_rows.predicted_close
                )
                metrics[-1] |= {
                    f"{split}_{name}": value for name, value in split_metrics.items()
                }
    return {
        "coefficients": pd.DataFrame(coefficients),
        "predictions": pd.concat(predictions),
        "metrics": pd.DataFrame(metrics),
    }


def pair_predictions(predictions):
    holdout = predictions[predictions.split == "holdout"][
        [*BAR_KEYS, "close_price", "model", "predicted_close"]
    ]
    model_pairs = [
        ("ema", "compound_ema"),
        ("ema", "tfidf_ema"),
        ("tfidf_ema", "compound_ema"),
        ("sma", "ema"),
    ]
    holdout = holdout.rename(columns={"predicted_close": "predicted"})
    self_joined = holdout.merge(
        holdout, on=[*BAR_KEYS, "close_price"], suffixes=("_a", "_b")
    )
    return self_joined.merge(pd.DataFrame(model_pairs, columns=["model_a", "model_b"]))


def test_study_outputs_match_reference(spark, tables, expected, tmp_path):
    assert_close(
        study.run_model_study(spark, tables, str(tmp_path)), expected["metrics"]
    )
    assert_close(
        spark.read.parquet(str(tmp_path / "predictions")).drop("train_rows"),
        expected["predictions"],
    )
    assert_close(
        spark.read.parquet(str(tmp_path / "comparisons")),
        pair_predictions(expected["predictions"]),
    )
    summary = pd.concat(
        map(pd.read_csv, sorted((tmp_path / "summary").glob("*.csv"))),
        ignore_index=True,
    )
    pd.testing.assert_frame_equal(
        summary, expected["metrics"][summary.columns].round(4)
    )
    assert json.loads((tmp_path / "_report.json").read_text())["rows"] == len(summary)


@pytest.mark.parametrize(
    ("query", "models"),
    [
        (study.price_model_metrics, "base|sma|ema"),
        (study.sentiment_model_metrics, "(polarity|compound)_.*"),
        (study.tfidf_model_metrics, "tfidf_.*"),
    ],
)
def test_metrics_per_model_family(spark, tables, expected, query, models):
    assert_close(
        query(spark, tables),
        expected["metrics"][expected["metrics"].model.str.fullmatch(models)],
    )


def test_stored_coefficients(spark, tables, expected):
    assert_close(study.fit_linear_models(spark, tables), expected["coefficients"])


def test_stored_model_predictions(spark, tables, expected):
    assert_close(study.score_saved_models(spark, tables), expected["predictions"])


def test_prediction_comparisons(spark, tables, expected):
    assert_close(
        study.compare_predictions(spark, tables),
        pair_predictions(expected["predictions"]),
    )
    holdout = expected["predictions"].query("split == 'holdout'")
    wide = holdout.pivot(
        index=[*BAR_KEYS, "close_price"], columns="model", values="predicted_close"
    )
    assert_close(
        study.compare_with_actuals(spark, tables),
        wide.add_prefix("predicted_").reset_index(),
    )


def test_best_model_per_symbol(spark, tables, expected):
    metrics = expected["metrics"].dropna(subset="holdout_mse")
    mse_by_symbol = metrics.groupby("symbol").holdout_mse
    metrics = metrics.assign(
        models_compared=mse_by_symbol.transform("size"), uses_news=metrics.model_no > 3
    )
    best_models = (
        metrics[metrics.holdout_mse <= 1.0001 * mse_by_symbol.transform("min") + 1e-12]
        .groupby("symbol")
        .head(1)
    )
    assert_close(study.best_model_per_symbol(spark, tables), best_models)


def test_news_gain(spark, tables, expected):
    metrics = expected["metrics"].dropna(subset="holdout_r2")
    metrics = metrics.assign(baseline=metrics.model.str[-3:])
    baselines = metrics[
        metrics.model.isin(PRICE_FEATURES) & (metrics.holdout_mse > 1e-12)
    ]
    pairs = metrics[metrics.model_no > 3].merge(
        baselines, on=["symbol", "baseline"], suffixes=("", "_base")
    )
    pairs["ratio"] = pairs.holdout_mse / pairs.holdout_mse_base
    pairs["gain"] = pairs.holdout_r2 - pairs.holdout_r2_base
    gains = pairs.groupby(["model", "baseline"], as_index=False).agg(
        symbols_compared=("ratio", "size"),
        symbols_better=("ratio", lambda ratio: (ratio < 0.9999).sum()),
        symbols_worse=("ratio", lambda ratio: (ratio > 1.0001).sum()),
        median_mse_ratio=("ratio", "median"),
        median_r2_gain=("gain", "median"),
    )
    assert_close(study.news_gain_by_model(spark, tables), gains)


def test_news_gain_significance(spark, tables, expected):
    holdout = (
        expected["predictions"]
        .query("split == 'holdout'")
        .eval("loss = (predicted_close - close_price) ** 2")
    )
    expected_rows = []
    for symbol, losses in holdout.pivot(
        index=BAR_KEYS, columns="model", values="loss"
    ).groupby("symbol"):
        for model in list(MODEL_FEATURES)[3:]:
            gain = (losses[model[-3:]] - losses[model]).dropna()
            t_statistic = (
                gain.mean() / gain.sem() if gain.max() - gain.min() >= 1e-9 else np.nan
            )
            expected_rows.append(
                (symbol, model, model[-3:], len(gain), gain.mean(), t_statistic)
            )
    actual = study.news_gain_significance(spark, tables)
    assert_close(
        actual, pd.DataFrame(expected_rows, columns=actual.columns).query("days > 0")
    )


def test_error_quantiles(spark, tables, expected):
    predictions = expected["predictions"].query("close_price > 0")
    quantiles = study.approx_error_quantiles(spark, tables).collect()
    assert len(quantiles) == 6
    for row in quantiles:
        rows = predictions[
            (predictions.model == row.model) & (predictions.split == row.split)
        ]
        relative_errors = (rows.predicted_close / rows.close_price - 1).abs()
        assert row.predictions == len(rows)
        for percentile in (50, 90, 99):
            assert (
                relative_errors <= row[f"error_p{percentile}"]
            ).mean() == pytest.approx(percentile / 100, abs=1.5 / len(rows))


@pytest.fixture(scope="module")
def forecasts(days):
    forecasts = []
    for _, rows in days.groupby("symbol"):
        rows = rows.assign(
            target_date=rows.trade_date.shift(-1),
            actual_close=rows.close_price.shift(-1),
        )
        for model in ("ema", "compound_ema"):
            examples = rows.dropna(
                subset=[*MODEL_FEATURES[model], "actual_close"]
            ).assign(model=model)
            train = examples[examples.target_date < HOLDOUT_START]
            holdout = examples[examples.target_date >= HOLDOUT_START]
            if len(train) > len(MODEL_FEATURES[model]):
                predicted = predict(
                    holdout, fit(train, MODEL_FEATURES[model], "actual_close")
                )
                forecasts.append(
                    holdout.assign(
                        last_close=holdout.close_price, predicted_close=predicted
                    )
                )
    return pd.concat(forecasts, ignore_index=True)


def test_next_day_forecast(spark, tables, forecasts):
    assert_close(study.next_day_forecast(spark, tables), forecasts)


def test_forecast_skill(spark, tables, forecasts):
    expected_rows = []
    for key, rows in forecasts.groupby(["symbol", "model"]):
        actual_change = rows.actual_close - rows.last_close
        predicted_change = rows.predicted_close - rows.last_close
        mse = ((predicted_change - actual_change) ** 2).mean()
        naive_mse = (actual_change**2).mean()
        skill = 1 - mse / naive_mse if naive_mse else np.nan
        expected_rows.append(
            (
                *key,
                len(rows),
                mse,
                naive_mse,
                (actual_change * predicted_change > 0)[actual_change != 0].mean(),
                skill,
            )
        )
    skill_scores = study.forecast_skill(spark, tables)
    assert_close(
        skill_scores, pd.DataFrame(expected_rows, columns=skill_scores.columns)
    )


def test_walk_forward_backtest(spark, tables, days):
    valid_rows = days.dropna(subset="ema")
    monthly_metrics = []
    for (symbol, month), rows in valid_rows.groupby(
        ["symbol", valid_rows.trade_date.map(lambda date: date.replace(day=1))]
    ):
        train = valid_rows[
            (valid_rows.symbol == symbol) & (valid_rows.trade_date < month)
        ]
        for model in ("ema", "compound_ema") if len(train) >= 40 else ():
            key = {"symbol": symbol, "model": model, "month_start": month}
            row_counts = {"train_rows": len(train), "scored_rows": len(rows)}
            monthly_metrics.append(
                key
                | row_counts
                | reference_metrics(
                    rows.close_price, predict(rows, fit(train, MODEL_FEATURES[model]))
                )
            )
    assert_close(
        study.walk_forward_backtest(spark, tables), pd.DataFrame(monthly_metrics)
    )


def test_feature_ablation(spark, tables, days):
    features = MODEL_FEATURES["compound_ema"]
    expected_rows = []
    for symbol, rows in days.groupby("symbol"):
        train, holdout = rows[rows.ema == "train"], rows[rows.ema == "holdout"]
        if len(train) > len(features) and len(holdout):
            fits = {
                excluded: fit(train, [f for f in features if f != excluded])
                for excluded in (None, *features)
            }
            mse = {
                name: reference_metrics(holdout.close_price, predict(holdout, fitted))[
                    "mse"
                ]
                for name, fitted in fits.items()
            }
            expected_rows += [(symbol, name, mse[None], mse[name]) for name in features]
    expected = pd.DataFrame(
        expected_rows, columns=["symbol", "feature", "full_mse", "mse_without"]
    )
    assert_close(study.feature_ablation(spark, tables), expected)
