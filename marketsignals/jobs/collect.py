"""Jobs that build the API and web article feeds from stored search responses and result pages."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession

from marketsignals.jobs.reporting import JobResult, finish_job, materialize_with_counts
from marketsignals.operators import cards, search
from marketsignals.settings import STUDY_PERIOD, Period
from marketsignals.sources.csv_files import write_news_csv
from marketsignals.sources.scratch import materialize
from marketsignals.sources.tables import read_validated_parquet


def collect_api_articles(
    spark: SparkSession,
    responses: str,
    queries: str,
    output: str,
    max_pages: int = search.MAX_PAGES,
    time_formats: Sequence[str] = (),
) -> JobResult:
    """Build the API feed from stored search responses and write it as CSV, sorted by symbol and publication time."""
    docs = search.extract_reachable_docs(
        read_validated_parquet(spark, responses, "api_responses"),
        read_validated_parquet(spark, queries, "search_queries"),
        max_pages,
    )
    clean = partial(search.clean_api_articles, time_formats=time_formats)
    articles, input_count, output_count = materialize_with_counts(
        docs, clean, "api-articles"
    )
    write_news_csv(articles, output, ["symbol", "pub_date", "web_url"])
    return finish_job(
        output, articles, {"rows_before_cleaning": input_count, "rows": output_count}
    )


def collect_web_articles(
    spark: SparkSession,
    pages: str,
    output: str,
    period: Period = STUDY_PERIOD,
    max_pages: int = cards.MAX_PAGES,
    layout: cards.CardLayout = cards.DEFAULT_LAYOUT,
) -> JobResult:
    """Build the web feed from stored result pages and write it as CSV, sorted by symbol and publication time."""
    articles = cards.clean_web_cards(
        read_validated_parquet(spark, pages, "web_pages"), period, max_pages, layout
    )
    articles = materialize(articles, "web-articles")
    write_news_csv(articles, output, ["symbol", "published_at", "url"])
    return finish_job(output, articles, {"rows": articles.count()})
