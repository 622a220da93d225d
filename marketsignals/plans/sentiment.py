"""Queries for news sentiment and its relationship to prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketsignals.operators import diagnostics, markets, news_joins
from marketsignals.operators.articles import assign_trading_session
from marketsignals.operators.bars import BAR_KEYS, select_bars_with_close
from marketsignals.operators.keywords import tag_topics
from marketsignals.operators.sentiment import score_articles
from marketsignals.operators.sentiment_rules import full_compound_scorer
from marketsignals.plans import inputs
from marketsignals.settings import STUDY_PERIOD
from marketsignals.sources.tables import read_table


def _score_articles(spark: SparkSession, data_dir: str, scorer: str) -> DataFrame:
    scored_articles = score_articles(
        inputs.load_articles(spark, data_dir),
        inputs.load_scorers(spark, data_dir, scorer),
    )
    return scored_articles.withColumnRenamed(f"{scorer}_hits", "hits")


def _read_close_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_bars_with_close(read_table(spark, data_dir, "price_bars")).select(
        *BAR_KEYS, "close_price"
    )


def article_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's mean word polarity, adjusted for modifiers, negation and exclamation marks."""
    return _score_articles(spark, data_dir, "polarity")


def article_compound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's compound score, adjusted for boosters, negation, all caps, contrast and punctuation."""
    return _score_articles(spark, data_dir, "compound")


def article_compound_full_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute compound scores with rules for idioms, emoticons, all-caps boosters, 'least', 'kind of' and 'never so'."""
    scorer = full_compound_scorer(read_table(spark, data_dir, "valence_lexicon"))
    return score_articles(
        inputs.load_articles(spark, data_dir), [scorer]
    ).withColumnRenamed("compound_hits", "hits")


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate polarity and compound scores by symbol and news date, with lags from the previous news date."""
    return inputs.load_daily_news_features(spark, data_dir, "polarity", "compound")


def bars_with_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join closing prices to same-day sentiment, filling days without news with zeros."""
    return news_joins.join_daily_news(
        _read_close_prices(spark, data_dir), daily_sentiment(spark, data_dir)
    )


def bars_with_market_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join closing prices to same-day sentiment aggregated across all symbols."""
    return news_joins.join_market_news(
        _read_close_prices(spark, data_dir), article_compound(spark, data_dir)
    )


def roll_news_to_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by trading day, rolling weekend and holiday news forward to the next trading day."""
    return news_joins.roll_news_forward(
        _read_close_prices(spark, data_dir), article_compound(spark, data_dir)
    )


def session_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment over close-to-close trading sessions to avoid look-ahead bias."""
    articles = assign_trading_session(inputs.load_articles(spark, data_dir))
    scored_articles = score_articles(
        articles, inputs.load_scorers(spark, data_dir, "compound")
    )
    all_bars = select_bars_with_close(
        read_table(spark, data_dir, "price_bars"), period=None
    )
    sessions = news_joins.roll_news_forward(all_bars, scored_articles, period=None)
    return sessions.filter(STUDY_PERIOD.contains("trade_date")).drop("rolled_articles")


def sentiment_return_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each symbol's sentiment with its returns at leads and lags of up to five trading days."""
    return diagnostics.compute_sentiment_lead_lag(bars_with_sentiment(spark, data_dir))


def news_burst_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trading days with unusually high news volume and report their same-day and forward returns."""
    daily_news = inputs.load_daily_news_features(spark, data_dir, "compound")
    return diagnostics.detect_news_bursts(
        news_joins.join_daily_news(_read_close_prices(spark, data_dir), daily_news)
    )


def market_adjusted_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's market-adjusted returns and join them to same-day news features."""
    daily_news = inputs.load_daily_news_features(spark, data_dir, "compound").select(
        "symbol", "news_date", "article_count", "compound_avg"
    )
    return news_joins.join_daily_news(
        markets.compute_market_adjusted_returns(_read_close_prices(spark, data_dir)),
        daily_news,
    )


def scorer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the polarity and compound scorers by source and month."""
    scorers = inputs.load_scorers(spark, data_dir, "polarity", "compound")
    return diagnostics.compute_scorer_agreement(
        score_articles(inputs.load_articles(spark, data_dir), scorers, keep=["source"])
    )


def topic_sentiment_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly news coverage and sentiment by symbol and topic (e.g. the company or its leader)."""
    tagged_articles = tag_topics(
        inputs.load_articles(spark, data_dir),
        read_table(spark, data_dir, "topic_keywords"),
    )
    scored_articles = score_articles(
        tagged_articles,
        inputs.load_scorers(spark, data_dir, "compound"),
        keep=["topics"],
    )
    return diagnostics.aggregate_topic_sentiment(scored_articles)
