"""Queries for per-symbol linear models of the closing price."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, expr

from marketsignals.jobs import tuning
from marketsignals.jobs.end_to_end import run_all
from marketsignals.jobs.prices import PriceStore
from marketsignals.jobs.study import ModelStore, WordLists, evaluate_models, run_study
from marketsignals.jobs.study_store import StudyStore
from marketsignals.operators import forecasting, markets, study, term_effects
from marketsignals.operators.articles import select_dated_articles
from marketsignals.operators.news_joins import daily_news_features
from marketsignals.operators.regression import explode_coefficients
from marketsignals.operators.splits import unpivot_splits
from marketsignals.operators.tfidf import SymbolMatrices
from marketsignals.plans import inputs
from marketsignals.settings import STUDY_PERIOD
from marketsignals.sources.scratch import materialize, scratch_path
from marketsignals.sources.tables import (
    read_table,
    table_columns,
    table_path,
    write_table,
)


def _rows(spark: SparkSession, data_dir: str, *news_kinds: str) -> DataFrame:
    daily_news = (
        inputs.load_daily_news_features(spark, data_dir, *news_kinds)
        if news_kinds
        else None
    )
    return study.study_rows(read_table(spark, data_dir, "price_bars"), daily_news)


def _load_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return study.build_feature_table(
        read_table(spark, data_dir, "price_bars"),
        inputs.load_daily_news_features(spark, data_dir, "compound"),
    )


def _predict_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return study.fit_and_score(_rows(spark, data_dir, *study.NEWS_FEATURES))


def model_row_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each feature set's complete rows to the train, test or holdout split."""
    return unpivot_splits(_rows(spark, data_dir)).select(
        "symbol", "feature_set", "trade_date", "split"
    )


def price_model_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate the three price-only models and write their predictions to ``output``."""
    return evaluate_models(
        _rows(spark, data_dir),
        study.PRICE_MODELS,
        output or scratch_path(spark, "predictions"),
    )


def sentiment_model_metrics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scorers: Sequence[str] = ("polarity", "compound"),
) -> DataFrame:
    """Evaluate the models with daily sentiment features and write their predictions to ``output``."""
    specs = study.build_news_model_specs(
        *(scorer.name for scorer in inputs.load_scorers(spark, data_dir, *scorers))
    )
    return evaluate_models(
        _rows(spark, data_dir, *scorers),
        specs,
        output or scratch_path(spark, "predictions"),
    )


def tfidf_model_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate the two models with latent text features and write their predictions to ``output``."""
    specs = study.build_news_model_specs("tfidf")
    return evaluate_models(
        _rows(spark, data_dir, "tfidf"),
        specs,
        output or scratch_path(spark, "predictions"),
    )


def tune_text_settings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate twelve configurations of each symbol's text model and write the selected one to ``output``."""
    news = inputs.news(spark, data_dir)
    stop_words = inputs.stop_words(spark, data_dir)
    bars = read_table(spark, data_dir, "price_bars")
    output = output or scratch_path(spark, "chosen")
    return tuning.tune_text_settings(bars, news, stop_words, output)


def run_model_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate all nine models per symbol and write the predictions, comparisons and summary to ``output``."""
    prices_path = table_path(data_dir, "price_bars")
    news_path = table_path(data_dir, "news_articles")
    return run_study(
        spark,
        prices_path,
        news_path,
        WordLists.in_folder(data_dir),
        output or scratch_path(spark, "study"),
    ).rows


def refresh_model_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the study at ``output``, refitting models for symbols with revised bars or late-arriving news."""
    output = output or scratch_path(spark, "study")
    news = inputs.news(spark, data_dir)
    scorers = inputs.load_scorers(spark, data_dir, "polarity", "compound")
    stop_words = inputs.stop_words(spark, data_dir)
    study_store = StudyStore(
        spark,
        f"{output}/study",
        partial(daily_news_features, scorers=scorers, stop_words=stop_words),
    )
    price_store = PriceStore(spark, f"{output}/prices")
    initial_bars = read_table(spark, data_dir, "price_bars")
    received_before_cutoff = expr(f"(received_at < DATE '{STUDY_PERIOD.end}') IS TRUE")
    study_store.initialize(initial_bars, news.filter(received_before_cutoff))
    price_store.initialize(initial_bars)
    price_store.apply_revisions(
        uuid4().hex, read_table(spark, data_dir, "bar_revisions")
    )
    bars = materialize(
        price_store.bars.read().filter(STUDY_PERIOD.contains("trade_date")), "bars"
    )
    study_store.refresh(bars.select(table_columns("price_bars")), news)

    revision_counts = bars.groupBy("symbol").agg(
        count("revision_id").alias("revised_bars")
    )
    late_news_by_symbol = select_dated_articles(
        news.filter(~received_before_cutoff)
    ).groupBy("symbol")
    late_news_by_symbol = late_news_by_symbol.agg(
        count_distinct("article_id").alias("new_articles")
    )
    previous_metrics = study_store.read_first().selectExpr(
        "symbol", "model", "holdout_mse AS previous_holdout_mse"
    )
    metric_columns = (
        "test_r2",
        "test_mse",
        "holdout_r2",
        "holdout_mse",
        "previous_holdout_mse",
    )
    return (
        study_store.read()
        .join(
            revision_counts.join(late_news_by_symbol, "symbol", "left").fillna(0),
            "symbol",
        )
        .join(previous_metrics, ["symbol", "model"], "left")
        .select("symbol", "model", "revised_bars", "new_articles", *metric_columns)
    )


def raw_pages_to_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the study end to end from the stored responses and pages, writing each stage to ``output``."""
    return run_all(spark, data_dir, output or scratch_path(spark, "stages")).rows


def fit_linear_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit all nine models per symbol, save them to ``output`` for later scoring, and return their coefficients."""
    store = ModelStore(spark, output or scratch_path(spark, "models"))
    models = study.fit_models(_rows(spark, data_dir, *study.NEWS_FEATURES))
    store.save(models, read_table(spark, data_dir, "price_bars"))
    return explode_coefficients(store.read())


def score_saved_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict test and holdout closes from saved models, writing both the models and predictions to ``output``."""
    output = output or scratch_path(spark, "scoring")
    dataset = materialize(_rows(spark, data_dir, *study.NEWS_FEATURES), "study-rows")
    store = ModelStore(spark, f"{output}/models")
    store.save(study.fit_models(dataset), read_table(spark, data_dir, "price_bars"))
    return write_table(store.score(dataset), f"{output}/predictions")


def term_price_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signed effect of each unigram and bigram on each symbol's predicted close."""
    matrices = SymbolMatrices(
        inputs.news(spark, data_dir), inputs.stop_words(spark, data_dir)
    )
    return term_effects.compute_term_price_effects(
        read_table(spark, data_dir, "price_bars"), matrices
    )


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize test and holdout R-squared and MSE for each symbol's nine models, rounded to four decimals."""
    return study.summarize_models(
        study.compute_indexed_metrics(_predict_all_models(spark, data_dir))
    )


def compare_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the holdout predictions of four model pairs with the actual close."""
    specs = [
        spec
        for spec in study.STUDY_MODELS
        if any(spec.name in pair for pair in study.COMPARISON_PAIRS)
    ]
    return study.compare_predictions(
        study.fit_and_score(_rows(spark, data_dir, "tfidf", "compound"), specs)
    )


def compare_with_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual close and all nine predictions for each holdout day, ready for plotting."""
    return study.compare_with_actuals(_predict_all_models(spark, data_dir))


def news_gain_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each news model's win rate and improvement over its price-only baseline across all symbols."""
    return study.compute_news_gain(
        study.compute_model_metrics(_predict_all_models(spark, data_dir))
    )


def news_gain_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each symbol's holdout improvement from news features is statistically significant."""
    return study.compute_news_gain_significance(_predict_all_models(spark, data_dir))


def best_model_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each symbol's best-performing model on the holdout month."""
    return study.select_best_models(
        study.compute_indexed_metrics(_predict_all_models(spark, data_dir))
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate relative error quantiles for the price-only models across all symbols."""
    return study.compute_error_quantiles(
        study.fit_and_score(_rows(spark, data_dir), study.PRICE_MODELS)
    )


def next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each holdout close from the previous day's features, with and without news."""
    return forecasting.forecast_next_day(_load_feature_rows(spark, data_dir))


def forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each symbol's next-day forecasts with the previous-close baseline on error and directional accuracy."""
    return forecasting.compute_forecast_skill(next_day_forecast(spark, data_dir))


def backtest_forecast_portfolio(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cost_rate: float = markets.COST_RATE,
) -> DataFrame:
    """Backtest a long-short portfolio on the next-day forecasts, net of costs, and write positions to ``output``."""
    weights = markets.compute_portfolio_weights(
        next_day_forecast(spark, data_dir), cost_rate
    )
    write_table(
        weights.filter("weight != 0"), output or scratch_path(spark, "positions")
    )
    return markets.backtest_portfolio(weights, cost_rate)


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly errors with and without news features, refitting on an expanding window."""
    return forecasting.walk_forward_backtest(_load_feature_rows(spark, data_dir))


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the change in each symbol's holdout error when one price or news feature is dropped."""
    return forecasting.feature_ablation(_rows(spark, data_dir, "compound"))
