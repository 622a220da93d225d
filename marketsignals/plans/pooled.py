"""Queries for pooled models trained across all symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketsignals.jobs import learning
from marketsignals.operators import pooled
from marketsignals.plans import inputs
from marketsignals.plans.prices import price_features
from marketsignals.plans.sentiment import daily_sentiment
from marketsignals.sources.scratch import scratch_path


def next_day_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build scale-invariant price and news features per trading day, labeled with the next-day return."""
    examples = pooled.build_return_examples(price_features(spark, data_dir))
    return pooled.with_news_signals(examples, daily_sentiment(spark, data_dir))


def pooled_return_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return error metrics for next-day return models with and without news, writing coefficients to ``output``."""
    return learning.train_pooled_models(
        next_day_examples(spark, data_dir), output or scratch_path(spark, "pooled")
    )


def sparse_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next-day model's lasso path, showing which features stay selected as the penalty increases."""
    return pooled.lasso_path(next_day_examples(spark, data_dir))


def boosted_return_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict next-day returns with gradient-boosted trees and save the model to ``output``."""
    examples = next_day_examples(spark, data_dir)
    return learning.train_boosted_returns(
        examples, output or scratch_path(spark, "boosted")
    ).rows


def news_direction_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the probability of a next-day price rise from daily news text alone and save the model to ``output``."""
    documents = inputs.load_documents(spark, data_dir)
    examples = pooled.build_return_examples(price_features(spark, data_dir))
    return learning.train_direction_classifier(
        documents, examples, output or scratch_path(spark, "direction")
    ).rows


def learned_article_tone(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each article's tone with a model trained on editor labels and save the model to ``output``."""
    return learning.train_tone_scorer(
        inputs.load_articles(spark, data_dir), output or scratch_path(spark, "tone")
    ).rows
