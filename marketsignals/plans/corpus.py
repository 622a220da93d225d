"""Queries on the API and web feeds and the corpus built from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketsignals.functions.times import NAMED_FORMATS
from marketsignals.jobs import corpus as corpus_jobs
from marketsignals.operators import corpus
from marketsignals.operators.feeds import ARTICLE_COLUMNS
from marketsignals.operators.story_groups import assign_story_groups
from marketsignals.plans.inputs import feed_rows
from marketsignals.sources.scratch import scratch_path
from marketsignals.sources.tables import read_table, table_path


def _build_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.build_corpus(
        feed_rows(spark, data_dir), read_table(spark, data_dir, "topic_keywords")
    )


def standardize_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both feeds in the common article schema, with trimmed text and UTC timestamps."""
    return feed_rows(spark, data_dir).select(*ARTICLE_COLUMNS)


def build_news_corpus(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each symbol's deduplicated, on-topic articles in the study period and write them as CSV."""
    api_path, web_path, keywords_path = (
        table_path(data_dir, name)
        for name in ("api_feed", "web_feed", "topic_keywords")
    )
    output = output or scratch_path(spark, "corpus")
    return corpus_jobs.build_news_corpus(
        spark, api_path, web_path, keywords_path, output
    ).rows


def audit_feed_times(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    formats: Sequence[str] = tuple(NAMED_FORMATS),
) -> DataFrame:
    """Report the rows each fallback timestamp format recovers and the number that remain unparseable.

    Both recovered and unparseable rows are written to ``output``.
    """
    api_feed, web_feed = (
        read_table(spark, data_dir, name) for name in ("api_feed", "web_feed")
    )
    return corpus_jobs.audit_feed_times(
        api_feed, web_feed, formats, output or scratch_path(spark, "times")
    )


def flag_corpus_topics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topics: Sequence[str] | None = None,
) -> DataFrame:
    """Filter and flag the corpus using each symbol's keyword lists, and write its articles to ``output``."""
    keywords = read_table(spark, data_dir, "topic_keywords")
    output = output or scratch_path(spark, "flagged")
    return corpus_jobs.flag_corpus_topics(
        feed_rows(spark, data_dir), keywords, output, topics
    )


def feed_row_outcomes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report why each feed row was kept in or dropped from the corpus, and quarantine dropped rows in ``output``."""
    keywords = read_table(spark, data_dir, "topic_keywords")
    quarantine_path = output or scratch_path(spark, "quarantine")
    return corpus_jobs.quarantine_feed_rows(
        feed_rows(spark, data_dir), keywords, quarantine_path
    )


def corpus_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each symbol's remaining and dropped rows at every stage of the corpus build."""
    return corpus.count_rows_by_stage(
        feed_rows(spark, data_dir), read_table(spark, data_dir, "topic_keywords")
    )


def corpus_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each symbol's corpus articles per source, ranked by descending count."""
    return corpus.count_articles_by_source(_build_corpus(spark, data_dir))


def corpus_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten oldest corpus articles for each symbol."""
    return corpus.preview_corpus(_build_corpus(spark, data_dir))


def feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between the two feeds for each symbol."""
    return corpus.compute_feed_overlap(feed_rows(spark, data_dir))


def approx_distinct_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct URL counts by source and month, to size the deduplication job before running it."""
    return corpus.approx_distinct_urls(feed_rows(spark, data_dir))


def duplicate_story_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all versions of each story, including those linked transitively through URL and title changes."""
    return assign_story_groups(feed_rows(spark, data_dir))
