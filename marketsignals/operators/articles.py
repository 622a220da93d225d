"""Prepare stored articles as dated texts and aggregate them into one document per symbol and day.

An article may be delivered more than once. The text and sentiment operators count an ``article_id``
once and remove duplicates inside a shuffle they need anyway, so callers need not deduplicate first.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import time

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    convert_timezone,
    count,
    count_distinct,
    date_add,
    expr,
    lag,
    lit,
    make_dt_interval,
)

from marketsignals.functions.text import article_text, has_text
from marketsignals.functions.times import floor_day

NEWS_DAY_KEY = ("symbol", "news_date")
ARTICLE_SORT_COLUMNS = ("published_at", "article_id")

EXCHANGE_ZONE = "America/New_York"
EXCHANGE_CLOSE = time(16)


def with_news_date(news: DataFrame) -> DataFrame:
    """Add ``news_date``, the UTC day, and drop undated articles. No text columns are read."""
    return news.filter("published_at IS NOT NULL").withColumn(
        "news_date", floor_day("published_at")
    )


def select_dated_articles(news: DataFrame) -> DataFrame:
    """Return the dated, non-empty articles with ``news_date``, and ``text_for_nlp`` in place of title and summary."""
    valid_articles = with_news_date(news).filter(
        has_text("title") | has_text("summary")
    )
    return valid_articles.withColumn(
        "text_for_nlp", article_text("title", "summary")
    ).drop("title", "summary")


def assign_trading_session(
    articles: DataFrame, zone: str = EXCHANGE_ZONE, close: time = EXCHANGE_CLOSE
) -> DataFrame:
    """Set ``news_date`` to the exchange's local date, or to the next day for news published at or after the close."""
    local_time = convert_timezone(lit("UTC"), lit(zone), "published_at")
    shifted_time = local_time - make_dt_interval(
        hours=lit(close.hour), mins=lit(close.minute)
    )
    return articles.withColumn("news_date", date_add(shifted_time.cast("date"), 1))


def prepare_news(news: DataFrame) -> DataFrame:
    """Return ``select_dated_articles`` deduplicated to one row per article."""
    return (
        select_dated_articles(news)
        .select("article_id", "symbol", "published_at", "news_date", "text_for_nlp")
        .distinct()
    )


def count_daily_articles(articles: DataFrame) -> DataFrame:
    """Count the distinct articles for each symbol and day that has news."""
    return articles.groupBy(*NEWS_DAY_KEY).agg(
        count_distinct("article_id").alias("article_count")
    )


def aggregate_daily_text(articles: DataFrame) -> DataFrame:
    """Count the articles per symbol and day, and concatenate their texts with spaces in publication order.

    Duplicates are removed first, across all tasks. A day's text is then one value and has to fit in one task. The term
    operators do not have this limit: they split high-volume days into passages.
    """
    deduplicated = articles.select(
        *NEWS_DAY_KEY, *ARTICLE_SORT_COLUMNS, "text_for_nlp"
    ).distinct()
    combined = f"listagg(text_for_nlp, ' ') WITHIN GROUP (ORDER BY {', '.join(ARTICLE_SORT_COLUMNS)}) AS combined_text"
    return deduplicated.groupBy(*NEWS_DAY_KEY).agg(
        count("*").alias("article_count"), expr(combined)
    )


def with_news_lags(
    daily: DataFrame, columns: Sequence[str], keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Add ``<column>_lag_1``: the value on the previous day with news, regardless of gaps, or 0 on the first day."""
    window = Window.partitionBy(*keys).orderBy("news_date")
    return daily.withColumns(
        {f"{name}_lag_1": lag(name, 1, 0).over(window) for name in columns}
    )
