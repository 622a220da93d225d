"""Evaluate the study's models with next-day forecasts, walk-forward backtests, ablation and a naive baseline.

The ``feature_table`` arguments are ``build_feature_table`` output with the news features the models need.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lead, signum, try_divide, when

from marketsignals.functions.stats import regression_metrics
from marketsignals.functions.times import floor_month
from marketsignals.operators.bars import trading_day_window
from marketsignals.operators.regression import (
    ModelSpec,
    get_feature_columns,
    fit_and_predict,
)
from marketsignals.operators.rows import is_complete
from marketsignals.operators.splits import split_column
from marketsignals.operators.study import MODELS
from marketsignals.settings import DEFAULT_STUDY, STUDY_PERIOD, Period, StudySettings

DEFAULT_FORECAST_MODELS = (MODELS["ema"], MODELS["compound_ema"])
MIN_BACKTEST_ROWS = 40

_ALL_FEATURES = "all features"


def evaluate_naive_forecast(
    features: DataFrame, settings: StudySettings = DEFAULT_STUDY
) -> DataFrame:
    """Compute error metrics for the naive previous-close forecast, per symbol and period."""
    period = when(settings.fit.contains("trade_date"), "fit").when(
        settings.holdout.contains("trade_date"), "holdout"
    )
    metrics = regression_metrics("close_price", "close_lag_1")
    return (
        features.withColumn("period", period)
        .dropna(subset=["close_lag_1", "period"])
        .groupBy("symbol", "period")
        .agg(
            count("*").alias("scored_rows"),
            *(metrics[name] for name in ("mae", "mse", "rmse", "r2")),
        )
    )


def with_next_bar(features: DataFrame) -> DataFrame:
    """Add the date and close of the symbol's next trading day, as ``target_date`` and ``next_close``."""
    lead_cols = {"target_date": "trade_date", "next_close": "close_price"}
    return features.withColumns(
        {
            name: lead(column).over(trading_day_window())
            for name, column in lead_cols.items()
        }
    )


def target_split(settings: StudySettings) -> Column:
    """Assign ``train`` or ``holdout`` by ``target_date``, so that no holdout close leaks into training."""
    in_fit = settings.fit.contains("target_date")
    in_holdout = settings.holdout.contains("target_date")
    return when(in_fit, "train").when(in_holdout, "holdout")


def forecast_next_day(
    feature_table: DataFrame,
    specs: Sequence[ModelSpec] = DEFAULT_FORECAST_MODELS,
    settings: StudySettings = DEFAULT_STUDY,
) -> DataFrame:
    """Forecast each holdout close from the previous trading day, using models trained only on the fit period."""
    complete = with_next_bar(feature_table).filter(
        is_complete([*get_feature_columns(specs), "next_close"])
    )
    examples = complete.withColumn(split_column("next_day"), target_split(settings))
    specs = [replace(spec, sample="next_day") for spec in specs]
    return fit_and_predict(
        examples, specs, "next_close", keep=["target_date", "close_price"]
    ).selectExpr(
        "symbol",
        "model",
        "target_date",
        "close_price AS last_close",
        "next_close AS actual_close",
        "prediction AS predicted_close",
    )


def compute_forecast_skill(forecasts: DataFrame) -> DataFrame:
    """Compare ``forecast_next_day`` output with the previous-close baseline on the same days, per symbol and model.

    ``skill`` is the relative reduction in MSE from the baseline, and is negative if the model does worse.
    ``direction_hit_rate`` is the fraction of non-zero price moves whose direction was predicted correctly.
    """
    mse = regression_metrics("actual_close", "predicted_close")["mse"]
    naive_mse = regression_metrics("actual_close", "last_close", prefix="naive_")["mse"]
    actual_sign, pred_sign = (
        signum(col(c) - col("last_close")) for c in ("actual_close", "predicted_close")
    )
    hit_rate = avg(
        when(actual_sign != 0, (pred_sign == actual_sign).cast("double"))
    ).alias("direction_hit_rate")
    errors = forecasts.groupBy("symbol", "model").agg(
        count("*").alias("forecasts"), mse, naive_mse, hit_rate
    )
    return errors.withColumn("skill", 1 - try_divide("mse", "naive_mse"))


def walk_forward_backtest(
    feature_table: DataFrame,
    specs: Sequence[ModelSpec] = DEFAULT_FORECAST_MODELS,
    period: Period = STUDY_PERIOD,
    min_rows: int = MIN_BACKTEST_ROWS,
) -> DataFrame:
    """Compute monthly error metrics, refitting each model on all of the symbol's complete rows before that month."""
    splits, monthly_specs = {}, []
    for month in period.months:
        sample = f"{month:%Y_%m}"
        split = f"CASE WHEN month_start < DATE '{month}' THEN 'train' WHEN month_start = DATE '{month}' THEN 'test' END"
        splits[split_column(sample)] = expr(split)
        monthly_specs += [replace(spec, sample=sample) for spec in specs]
    complete = feature_table.filter(is_complete(get_feature_columns(specs))).withColumn(
        "month_start", floor_month("trade_date")
    )
    predictions = fit_and_predict(
        complete.withColumns(splits),
        monthly_specs,
        "close_price",
        ["month_start"],
        min_rows,
    )
    metrics = regression_metrics("close_price", "prediction")
    return predictions.groupBy("symbol", "model", "month_start", "train_rows").agg(
        count("*").alias("scored_rows"), metrics["mae"], metrics["mse"]
    )


def feature_ablation(
    dataset: DataFrame, spec: ModelSpec = MODELS["compound_ema"]
) -> DataFrame:
    """Compute a model's holdout MSE per symbol with and without each feature, on ``study_rows`` output."""
    variants = [replace(spec, name=_ALL_FEATURES)] + [
        replace(
            spec,
            name=excluded,
            features=tuple(name for name in spec.features if name != excluded),
        )
        for excluded in spec.features
    ]
    holdout = fit_and_predict(dataset, variants, "close_price").filter(
        "split = 'holdout'"
    )
    mse = regression_metrics("close_price", "prediction")["mse"]
    errors = (
        holdout.groupBy("symbol", "model")
        .agg(mse)
        .toDF("symbol", "feature", "mse_without")
    )
    is_full_model = col("feature") == _ALL_FEATURES
    full_mse = F.max(when(is_full_model, col("mse_without"))).over(
        Window.partitionBy("symbol")
    )
    return errors.select(
        "symbol", "feature", full_mse.alias("full_mse"), "mse_without"
    ).filter(~is_full_model)
