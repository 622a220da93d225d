"""Queries for news text analysis: keywords, terms, TF-IDF weights and latent components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketsignals.jobs import text_models
from marketsignals.operators import (
    articles,
    keywords,
    latent,
    terms,
    tfidf,
    wide_themes,
)
from marketsignals.operators.bars import BAR_KEYS, select_bars_with_close
from marketsignals.operators.news_joins import join_daily_news
from marketsignals.plans import inputs
from marketsignals.sources.scratch import scratch_path
from marketsignals.sources.tables import read_table


def _build_tfidf_matrices(spark: SparkSession, data_dir: str) -> tfidf.SymbolMatrices:
    return tfidf.SymbolMatrices(
        inputs.news(spark, data_dir), inputs.stop_words(spark, data_dir)
    )


def prepare_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated articles with their news date and text."""
    return articles.prepare_news(read_table(spark, data_dir, "news_articles"))


def tag_all_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each article against all symbols' keywords to find news assigned to a different symbol."""
    return keywords.tag_all_symbols(
        inputs.load_articles(spark, data_dir),
        read_table(spark, data_dir, "topic_keywords"),
    )


def keyword_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report match statistics per keyword to find those that never match or mostly match inside other words."""
    return keywords.audit_keywords(
        inputs.load_articles(spark, data_dir),
        read_table(spark, data_dir, "topic_keywords"),
    )


def symbol_co_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count article co-mentions for each pair of symbols."""
    return keywords.count_co_mentions(
        inputs.load_articles(spark, data_dir),
        read_table(spark, data_dir, "topic_keywords"),
    )


def daily_news_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles and concatenate them into one document per symbol and day."""
    return articles.aggregate_daily_text(inputs.load_articles(spark, data_dir))


def daily_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigrams and bigrams in each symbol's daily document."""
    return terms.term_counts(inputs.load_documents(spark, data_dir))


def top_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's 300 most frequent terms and their inverse document frequencies."""
    return tfidf.top_vocabulary(_build_tfidf_matrices(spark, data_dir))


def daily_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalized TF-IDF weights for each symbol's daily news over its own vocabulary."""
    return tfidf.tfidf(_build_tfidf_matrices(spark, data_dir))


def frozen_vocabulary_tfidf(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Vectorize holdout news with a vocabulary built only from the fit period, saving the vocabulary to ``output``."""
    news = inputs.news(spark, data_dir)
    stop_words = inputs.stop_words(spark, data_dir)
    return text_models.vectorize_holdout_news(
        news, stop_words, output or scratch_path(spark, "vocabulary")
    )


def latent_term_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term loadings for each symbol's ten latent components."""
    return latent.compute_term_loadings(_build_tfidf_matrices(spark, data_dir))


def daily_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the article count and ten latent features per symbol and news date."""
    return inputs.load_daily_news_features(spark, data_dir, "tfidf")


def bars_with_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join closing prices to same-day latent text features, filling days without news with zeros."""
    close_prices = select_bars_with_close(
        read_table(spark, data_dir, "price_bars")
    ).select(*BAR_KEYS, "close_price")
    return join_daily_news(close_prices, daily_text_features(spark, data_dir))


def market_latent_components(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Project daily documents onto ten market-wide latent components and save the components to ``output``."""
    return text_models.learn_market_themes(
        inputs.load_documents(spark, data_dir), output or scratch_path(spark, "themes")
    )


def cluster_news_days(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group all symbols' daily documents into eight clusters and save the centroids to ``output``."""
    return text_models.cluster_news_days(
        inputs.load_documents(spark, data_dir),
        output or scratch_path(spark, "clusters"),
    )


def approx_latent_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ten latent components over the full vocabulary, which is too large for an exact decomposition."""
    return wide_themes.approx_term_loadings(inputs.load_documents(spark, data_dir))


def approx_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top 300 terms across all symbols. Counts are exact, but callers should treat them as estimates."""
    top_terms = terms.compute_monthly_top_terms(inputs.load_documents(spark, data_dir))
    return top_terms.selectExpr(
        "month_start", "term", "total_count AS estimated_count", "month_total"
    )
