"""Fit, score and compare the study's nine closing-price models.

These models explain a day's close; they do not forecast it. Open minus close and the moving averages
already contain the close. The ``forecasting`` module has versions without this target leakage.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    percentile_approx,
    row_number,
    sqrt,
    stddev,
    substring_index,
    try_divide,
    when,
)

from marketsignals.functions.stats import (
    PERFECT_FIT_TOLERANCE,
    regression_metrics,
    round_metric,
    has_variation,
)
from marketsignals.operators.bars import (
    BAR_KEYS,
    BASE_FEATURES,
    EMA_FEATURES,
    LAG_FEATURES,
    SMA_FEATURES,
    select_bars_with_close,
    with_price_features,
)
from marketsignals.operators.latent import NUM_COMPONENTS, feature_names
from marketsignals.operators.news_joins import join_daily_news
from marketsignals.operators.regression import (
    ModelSpec,
    fit_and_predict,
    fit_ols,
    fit_with_predictions,
    predict,
)
from marketsignals.operators.rows import explode_variants, keep_first_per_group
from marketsignals.operators.skew import compute_exact_medians
from marketsignals.operators.splits import unpivot_splits, split_train_test
from marketsignals.settings import DEFAULT_STUDY, STUDY_PERIOD, Period, StudySettings
from marketsignals.sources.scratch import materialize
from marketsignals.sources.tables import small_table

FEATURE_SETS = {
    "base": BASE_FEATURES,
    "sma": (*BASE_FEATURES, *LAG_FEATURES, *SMA_FEATURES),
    "ema": (*BASE_FEATURES, *LAG_FEATURES, *EMA_FEATURES),
}

_COUNT_FEATURES = ("article_count", "article_count_lag_1")
NEWS_FEATURES = {
    "tfidf": (*_COUNT_FEATURES, *feature_names()),
    "polarity": (
        *_COUNT_FEATURES,
        "polarity_avg",
        "polarity_max",
        "polarity_min",
        "polarity_avg_lag_1",
    ),
    "compound": (
        *_COUNT_FEATURES,
        "compound_avg",
        "compound_max",
        "compound_min",
        "compound_avg_lag_1",
    ),
}

COMPARISON_PAIRS = (
    ("ema", "compound_ema"),
    ("ema", "tfidf_ema"),
    ("tfidf_ema", "compound_ema"),
    ("sma", "ema"),
)
SCORED_SPLITS = ("test", "holdout")

# Relative tolerance within which two errors count as a tie.
_TIE_TOLERANCE = 1e-4


def build_news_model_specs(
    *kinds: str, components: int = NUM_COMPONENTS
) -> tuple[ModelSpec, ...]:
    """Build two model specs per kind of news feature, extending the ``sma`` and ``ema`` feature sets."""
    unknown = sorted(set(kinds) - set(NEWS_FEATURES))
    if unknown:
        raise ValueError(
            f"unknown news features {unknown}; choose from {list(NEWS_FEATURES)}"
        )
    news_features = NEWS_FEATURES | {
        "tfidf": (*_COUNT_FEATURES, *feature_names(components))
    }
    return tuple(
        ModelSpec(
            f"{kind}_{baseline}",
            FEATURE_SETS[baseline] + news_features[kind],
            sample=baseline,
        )
        for kind in kinds
        for baseline in ("sma", "ema")
    )


PRICE_MODELS = tuple(
    ModelSpec(name, features, sample=name) for name, features in FEATURE_SETS.items()
)
NEWS_MODELS = build_news_model_specs(*NEWS_FEATURES)
STUDY_MODELS = PRICE_MODELS + NEWS_MODELS
MODELS = {spec.name: spec for spec in STUDY_MODELS}


def build_study_model_specs(settings: StudySettings) -> tuple[ModelSpec, ...]:
    """Build the ``STUDY_MODELS`` specs with the number of latent features in ``settings``."""
    return PRICE_MODELS + build_news_model_specs(
        *NEWS_FEATURES, components=settings.text.components
    )


def build_feature_table(
    bars: DataFrame, daily_news: DataFrame | None = None, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Build one row of news and price features per symbol and trading day.

    News is joined while the bars are still partitioned by symbol and date from deduplication.
    Feature computation, splitting and fitting then share one further shuffle by symbol.
    """
    daily_bars = select_bars_with_close(bars, period)
    return with_price_features(
        daily_bars if daily_news is None else join_daily_news(daily_bars, daily_news),
        period,
    )


def study_rows(
    bars: DataFrame,
    daily_news: DataFrame | None = None,
    settings: StudySettings = DEFAULT_STUDY,
) -> DataFrame:
    """Build the feature table and add a split column for each feature set."""
    return split_train_test(
        build_feature_table(bars, daily_news, settings.period), FEATURE_SETS, settings
    )


def fit_models(
    dataset: DataFrame,
    specs: Sequence[ModelSpec] = STUDY_MODELS,
    *,
    scored: bool = False,
) -> DataFrame:
    """Fit each model to the close on its feature set's train rows. If ``scored``, include its ``predictions``."""
    return (fit_with_predictions if scored else fit_ols)(dataset, specs, "close_price")


def _to_close_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.selectExpr(
        "symbol",
        "model",
        "trade_date",
        "split",
        "close_price",
        "prediction AS predicted_close",
        "train_rows",
    )


def score_models(
    dataset: DataFrame, models: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each stored model's ``predicted_close`` on its test and holdout rows, using the same fit for both."""
    eval_df = unpivot_splits(dataset).filter(col("split").isin(*SCORED_SPLITS))
    return _to_close_predictions(
        predict(eval_df.withColumnRenamed("feature_set", "sample"), models, features)
    )


def fit_and_score(
    dataset: DataFrame, specs: Sequence[ModelSpec] = STUDY_MODELS
) -> DataFrame:
    """Fit and score in a single pass. Equivalent to ``fit_models`` followed by ``score_models``."""
    return _to_close_predictions(
        fit_and_predict(dataset, specs, "close_price", keep=["trade_date"])
    )


def extract_predictions(models: DataFrame) -> DataFrame:
    """Extract predictions from ``fit_models(..., scored=True)`` without refitting. Output matches ``fit_and_score``."""
    exploded = models.select("symbol", "model", "train_rows", inline("predictions"))
    return _to_close_predictions(exploded.withColumnRenamed("actual", "close_price"))


def select_holdout_predictions(predictions: DataFrame) -> DataFrame:
    """Select every model's holdout predictions along with the actual closes."""
    holdout = predictions.filter(col("split") == "holdout")
    return holdout.select(
        "symbol", "model", "trade_date", "close_price", "predicted_close"
    )


def compute_model_metrics(predictions: DataFrame) -> DataFrame:
    """Compute split sizes and test and holdout R-squared, MSE, RMSE and MAE per symbol and model."""
    row_counts, metrics = [], []
    for split in SCORED_SPLITS:
        actual = f"IF(split = '{split}', close_price, NULL)"
        row_counts.append(expr(f"count({actual}) AS {split}_rows"))
        metrics += regression_metrics(
            actual, "predicted_close", prefix=f"{split}_"
        ).values()
    return predictions.groupBy("symbol", "model", "train_rows").agg(
        *row_counts, *metrics
    )


def compute_indexed_metrics(predictions: DataFrame) -> DataFrame:
    """Return ``compute_model_metrics`` without split sizes, adding ``model_no``, the 1-based index in ``MODELS``."""
    metrics = compute_model_metrics(predictions).drop(
        "train_rows", "test_rows", "holdout_rows"
    )
    model_no = array_position(lit(list(MODELS)), col("model")).cast("int")
    return metrics.select(
        "symbol", "model", model_no.alias("model_no"), *metrics.columns[2:]
    )


def summarize_models(metrics: DataFrame) -> DataFrame:
    """Select test and holdout R-squared and MSE from ``compute_indexed_metrics``, rounded to four decimals."""
    metric_cols = [
        f"{split}_{name}" for split in SCORED_SPLITS for name in ("r2", "mse")
    ]
    return metrics.select(
        "symbol",
        "model_no",
        "model",
        *(round_metric(name).alias(name) for name in metric_cols),
    )


def compare_with_actuals(
    predictions: DataFrame, models: Iterable[str] = tuple(MODELS)
) -> DataFrame:
    """Pivot to one row per symbol and holdout day with the actual close and ``predicted_<model>`` (null if missing)."""
    columns = (
        expr(f"max(IF(model = '{name}', predicted_close, NULL)) AS predicted_{name}")
        for name in models
    )
    return (
        select_holdout_predictions(predictions)
        .groupBy(*BAR_KEYS, "close_price")
        .agg(*columns)
    )


def compare_predictions(
    predictions: DataFrame, pairs: Sequence[tuple[str, str]] = COMPARISON_PAIRS
) -> DataFrame:
    """Return each model pair's predictions for the holdout days that both cover. All pairs share one shuffle."""
    pivoted = compare_with_actuals(
        predictions, sorted({name for pair in pairs for name in pair})
    )
    variants = (
        {
            "model_a": lit(model_a),
            "model_b": lit(model_b),
            "predicted_a": col(f"predicted_{model_a}"),
            "predicted_b": col(f"predicted_{model_b}"),
        }
        for model_a, model_b in pairs
    )
    return (
        pivoted.select(*BAR_KEYS, "close_price", explode_variants(variants))
        .dropna(subset=["predicted_a", "predicted_b"])
        .select(
            "symbol",
            "model_a",
            "model_b",
            "trade_date",
            "close_price",
            "predicted_a",
            "predicted_b",
        )
    )


def select_best_models(metrics: DataFrame) -> DataFrame:
    """Select each symbol's best model by holdout MSE in ``compute_indexed_metrics``, breaking ties by ``model_no``."""
    window = Window.partitionBy("symbol")
    candidates = (
        metrics.dropna(subset=["holdout_mse"])
        .withColumns(
            {
                "lowest": F.min("holdout_mse").over(window),
                "models_compared": count("*").over(window),
            }
        )
        .filter(
            col("holdout_mse")
            <= col("lowest") * (1 + _TIE_TOLERANCE) + PERFECT_FIT_TOLERANCE
        )
    )
    return keep_first_per_group(candidates, ["symbol"], ["model_no"]).select(
        "symbol",
        "model",
        (~col("model").isin(*FEATURE_SETS)).alias("uses_news"),
        col("models_compared").cast("int"),
        "holdout_mse",
        "holdout_r2",
        "test_mse",
    )


def compute_news_gain(metrics: DataFrame) -> DataFrame:
    """Compare each news model with its price-only baseline on the holdout: symbols better or worse, and median gain."""
    holdout = materialize(
        metrics.select("symbol", "model", "holdout_mse", "holdout_r2").dropna(),
        "metrics",
    )
    baselines = holdout.filter(col("holdout_mse") > PERFECT_FIT_TOLERANCE).toDF(
        "symbol", "baseline", "base_mse", "base_r2"
    )
    gains = (
        holdout.filter(col("model").isin([spec.name for spec in NEWS_MODELS]))
        .withColumn("baseline", substring_index("model", "_", -1))
        .join(baselines, ["symbol", "baseline"])
        .selectExpr(
            "symbol",
            "model",
            "holdout_mse / base_mse AS mse_ratio",
            "holdout_r2 - base_r2 AS r2_gain",
        )
    )
    counts = gains.groupBy("model").agg(
        count("*").alias("symbols_compared"),
        count_if(col("mse_ratio") < 1 - _TIE_TOLERANCE).alias("symbols_better"),
        count_if(col("mse_ratio") > 1 + _TIE_TOLERANCE).alias("symbols_worse"),
    )
    measures = ["mse_ratio", "r2_gain"]
    medians = (
        compute_exact_medians(
            gains.unpivot(["symbol", "model"], measures, "measure", "value"),
            ["model", "measure"],
            "value",
        )
        .groupBy("model")
        .agg(
            *(
                expr(f"max(IF(measure = '{name}', median, NULL)) AS median_{name}")
                for name in measures
            )
        )
    )
    model_pairs = [(spec.name, spec.sample) for spec in NEWS_MODELS]
    all_models = small_table(
        metrics.sparkSession, model_pairs, "model string, baseline string"
    )
    return (
        all_models.join(counts, "model", "left")
        .fillna(0)
        .join(medians, "model", "left")
    )


def compute_news_gain_significance(predictions: DataFrame) -> DataFrame:
    """Compute the holdout ``mse_gain`` over the baseline and its test statistic, per symbol and news model.

    ``statistic`` is the Diebold-Mariano (1995) statistic for one-day errors; compare it against Student's t
    with ``days - 1`` degrees of freedom. It is null if the daily gain is constant, as for a symbol without news.
    """
    paired = compare_predictions(
        predictions, [(spec.name, spec.sample) for spec in NEWS_MODELS]
    )
    gain = (
        "pow(predicted_b - close_price, 2) - pow(predicted_a - close_price, 2) AS gain"
    )
    statistic = when(
        has_variation("gain"),
        try_divide(avg("gain"), stddev("gain") / sqrt(count("*"))),
    )
    return (
        paired.selectExpr("symbol", "model_a AS model", "model_b AS baseline", gain)
        .groupBy("symbol", "model", "baseline")
        .agg(
            count("*").alias("days"),
            avg("gain").alias("mse_gain"),
            statistic.alias("statistic"),
        )
    )


def compute_error_quantiles(
    predictions: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate relative error quantiles across symbols per model and split, within ``1 / accuracy`` in rank."""
    relative_error = F.abs(col("predicted_close") - col("close_price")) / col(
        "close_price"
    )
    quantiles = percentile_approx(
        relative_error, [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        predictions.filter(col("close_price") > 0)
        .groupBy("model", "split")
        .agg(
            count("*").alias("predictions"),
            *(
                quantiles[i].alias(f"error_p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def flag_best_trial(trials: DataFrame, complexity_order: Sequence[str]) -> DataFrame:
    """Add ``is_chosen``, marking each symbol's simplest trial among those tied for the lowest ``test_mse``."""
    window = Window.partitionBy("symbol")
    is_tied = (
        col("test_mse")
        <= F.min("test_mse").over(window) * (1 + _TIE_TOLERANCE) + PERFECT_FIT_TOLERANCE
    )
    rank = row_number().over(window.orderBy(desc("is_close"), *complexity_order))
    return (
        trials.withColumn("is_close", is_tied)
        .withColumn("is_chosen", rank == 1)
        .drop("is_close")
    )
