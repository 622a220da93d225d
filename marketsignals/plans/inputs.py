"""Load tables from a data directory and prepare them as query inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketsignals.operators.articles import select_dated_articles
from marketsignals.operators.feeds import union_feeds
from marketsignals.operators.news_joins import daily_news_features
from marketsignals.operators.sentiment import Scorer
from marketsignals.operators.sentiment_rules import compound_scorer, polarity_scorer
from marketsignals.operators.terms import (
    Documents,
    build_daily_documents,
    collect_stop_words,
)
from marketsignals.sources.tables import read_table

_SCORERS = {
    "polarity": (polarity_scorer, "polarity_lexicon"),
    "compound": (compound_scorer, "valence_lexicon"),
}


def feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and union both feeds in the common article schema."""
    return union_feeds(
        read_table(spark, data_dir, "api_feed"), read_table(spark, data_dir, "web_feed")
    )


def news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the article store (``news_articles``)."""
    return read_table(spark, data_dir, "news_articles")


def load_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dated, non-empty records from the article store."""
    return select_dated_articles(news(spark, data_dir))


def stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    """Load the stop words to exclude from term counts."""
    return collect_stop_words(read_table(spark, data_dir, "stop_words"))


def load_documents(spark: SparkSession, data_dir: str) -> Documents:
    """Load the articles as one document per symbol and news day."""
    return build_daily_documents(news(spark, data_dir), stop_words(spark, data_dir))


def load_scorers(spark: SparkSession, data_dir: str, *names: str) -> list[Scorer]:
    """Load the named sentiment scorers with their lexicons. Raise ``ValueError`` for unknown names."""
    unknown = sorted(set(names) - set(_SCORERS))
    if unknown:
        raise ValueError(f"unknown scorers {unknown}; choose from {list(_SCORERS)}")
    return [
        factory(read_table(spark, data_dir, lexicon))
        for factory, lexicon in (_SCORERS[name] for name in names)
    ]


def load_daily_news_features(
    spark: SparkSession, data_dir: str, *feature_types: str
) -> DataFrame:
    """Load features of the given types (``tfidf``, ``polarity``, ``compound``) per symbol and news day."""
    scorers = load_scorers(
        spark, data_dir, *(name for name in feature_types if name != "tfidf")
    )
    tfidf_stop_words = stop_words(spark, data_dir) if "tfidf" in feature_types else None
    return daily_news_features(news(spark, data_dir), scorers, tfidf_stop_words)
