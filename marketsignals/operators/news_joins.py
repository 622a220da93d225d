"""Joins between daily news and trading days. Both sides have one row per symbol and day, so there is no key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, expr

from marketsignals.operators.articles import (
    NEWS_DAY_KEY,
    count_daily_articles,
    select_dated_articles,
    with_news_lags,
)
from marketsignals.operators.bars import BAR_KEYS
from marketsignals.operators.latent import daily_text_features, feature_names
from marketsignals.operators.sentiment import (
    Scorer,
    compute_daily_sentiment,
    aggregate_daily_scores,
)
from marketsignals.operators.tfidf import SymbolMatrices
from marketsignals.settings import DEFAULT_TEXT, STUDY_PERIOD, Period, TextSettings

_MARKET_COLUMN_NAMES = {
    "article_count": "market_articles",
    "compound_avg": "market_avg",
    "compound_max": "market_max",
    "compound_min": "market_min",
    "article_count_lag_1": "market_articles_lag_1",
    "compound_avg_lag_1": "market_avg_lag_1",
}


def daily_news_features(
    news: DataFrame,
    scorers: Sequence[Scorer] = (),
    stop_words: Sequence[str] | None = None,
    text: TextSettings = DEFAULT_TEXT,
) -> DataFrame:
    """Compute article counts, scorer aggregates and, given ``stop_words``, latent features per symbol and news day."""
    articles = select_dated_articles(news)
    text_features = (
        None
        if stop_words is None
        else daily_text_features(SymbolMatrices(news, stop_words, text))
    )
    if not scorers:
        return (
            with_news_lags(count_daily_articles(articles), ["article_count"])
            if text_features is None
            else text_features
        )
    sentiment = compute_daily_sentiment(articles, scorers)
    if text_features is None:
        return sentiment
    return sentiment.join(
        text_features.select(*NEWS_DAY_KEY, *feature_names(text.components)),
        list(NEWS_DAY_KEY),
    )


def join_daily_news(bars: DataFrame, daily_news: DataFrame) -> DataFrame:
    """Left-join ``daily_news`` to bars by date, zero-filling all features, including lags, on days without news.

    News on a date with no bar is not rolled forward; it appears only in the next news day's lags.
    If ``daily_news`` has no symbol column, it applies to all symbols.
    """
    news = daily_news.withColumnRenamed("news_date", "trade_date")
    join_keys = [name for name in BAR_KEYS if name in news.columns]
    feature_cols = [name for name in news.columns if name not in join_keys]
    return (
        bars.join(news, join_keys, "left")
        .select(*bars.columns, *feature_cols)
        .fillna(0, subset=feature_cols)
    )


def join_market_news(
    bars: DataFrame, scored_articles: DataFrame, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Join the period's daily compound sentiment, aggregated over all symbols' articles, to the bars."""
    market_sentiment = aggregate_daily_scores(
        scored_articles, ["compound"], keys=()
    ).filter(period.contains("news_date"))
    # Safe to broadcast: at most one row per day in the period.
    return join_daily_news(
        bars, broadcast(market_sentiment.withColumnsRenamed(_MARKET_COLUMN_NAMES))
    )


def roll_news_forward(
    bars: DataFrame, scored_articles: DataFrame, period: Period | None = STUDY_PERIOD
) -> DataFrame:
    """Aggregate each article into its symbol's first trading day on or after the article's date.

    Articles are filtered to ``period``, if set, and pre-aggregated by day. News days and trading days are then
    unioned and matched with a single descending window to avoid a range join.
    """
    news_days = (
        (
            scored_articles.filter(period.contains("news_date"))
            if period
            else scored_articles
        )
        .groupBy(*NEWS_DAY_KEY)
        .agg(
            count("*").alias("articles"),
            *(
                expr(f"{agg_name}(compound) AS {agg_name}")
                for agg_name in ("sum", "max", "min")
            ),
        )
    )
    timeline = bars.select(*BAR_KEYS, col("trade_date").alias("news_date")).unionByName(
        news_days, allowMissingColumns=True
    )
    lookahead_window = Window.partitionBy("symbol").orderBy(desc("news_date"))
    return (
        timeline.withColumn("trade_date", F.min("trade_date").over(lookahead_window))
        .dropna(subset=["trade_date"])
        .groupBy(*BAR_KEYS)
        .agg(
            F.sum("articles").alias("article_count"),
            expr(
                "sum(articles) FILTER (WHERE news_date < trade_date) AS rolled_articles"
            ),
            (F.sum("sum") / F.sum("articles")).alias("compound_avg"),
            F.max("max").alias("compound_max"),
            F.min("min").alias("compound_min"),
        )
        .fillna(0)
    )
