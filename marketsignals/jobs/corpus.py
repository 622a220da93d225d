"""Full and incremental builds of the news corpus from the API and web feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from marketsignals.jobs.reporting import JobResult, finish_job, materialize_with_counts
from marketsignals.operators.corpus import (
    CORPUS_COLUMNS,
    LINK_KEYS,
    TOPICS,
    select_corpus_candidates,
    flag_every_topic,
    filter_on_topic,
    label_row_outcomes,
    topic_flag_names,
)
from marketsignals.operators.corpus_merge import (
    LINK_STATE_SCHEMA,
    select_corpus_rows,
    compute_link_upserts,
)
from marketsignals.operators.feeds import (
    API_FEED,
    ARTICLE_COLUMNS,
    WEB_FEED,
    summarize_time_formats,
    detect_time_formats,
)
from marketsignals.settings import STUDY_PERIOD, Period
from marketsignals.sources.csv_files import write_news_csv
from marketsignals.sources.keyed_table import KeyedTable
from marketsignals.sources.news_files import read_feeds, read_keywords
from marketsignals.sources.scratch import materialize
from marketsignals.sources.tables import write_table


def build_news_corpus(
    spark: SparkSession,
    api_feed: str,
    web_feed: str,
    keywords: str,
    output: str,
    period: Period = STUDY_PERIOD,
    symbol: str | None = None,
    topics: Sequence[str] = TOPICS,
    time_formats: Sequence[str] = (),
) -> JobResult:
    """Combine both feeds into a CSV corpus sorted by symbol and publication time, with one flag column per topic.

    Each feed or keyword input can be a table or CSV files. Inputs without a symbol column default to ``symbol``.
    """
    candidates = select_corpus_candidates(
        read_feeds(spark, api_feed, web_feed, symbol, time_formats), period
    )
    keywords_df = read_keywords(spark, keywords, symbol)
    columns = (*CORPUS_COLUMNS, *topic_flag_names(topics).values())
    corpus, n_input, n_rows = materialize_with_counts(
        candidates,
        lambda df: filter_on_topic(df, keywords_df, topics).select(*columns),
        "corpus",
    )
    write_news_csv(corpus, output, ["symbol", "published_at", "url"])
    n_api = corpus.filter("source = 'api'").count()
    counts = {
        "rows_before_keyword_filter": n_input,
        "rows": n_rows,
        "api_rows": n_api,
        "web_rows": n_rows - n_api,
    }
    return finish_job(output, corpus, counts)


def flag_corpus_topics(
    articles: DataFrame,
    keywords: DataFrame,
    output: str,
    topics: Sequence[str] | None = None,
) -> DataFrame:
    """Write the corpus for ``topics`` (default: all) and return one row per article and topic of its symbol."""
    topic_keywords = (
        keywords if topics is None else keywords.filter(col("topic").isin(*topics))
    )
    corpus = write_table(
        flag_every_topic(select_corpus_candidates(articles), topic_keywords), output
    )
    flags = corpus.select("*", explode("flags").alias("topic", "is_related"))
    return flags.select(*LINK_KEYS, "topic", "published_at", "source", "is_related")


def audit_feed_times(
    api_feed: DataFrame, web_feed: DataFrame, time_formats: Sequence[str], output: str
) -> DataFrame:
    """Write rows parsed by a fallback format to ``recovered`` and rows with no valid timestamp to ``quarantine``.

    Return row counts by symbol, source and timestamp format.
    """
    audit = detect_time_formats(api_feed, API_FEED, time_formats).union(
        detect_time_formats(web_feed, WEB_FEED, time_formats)
    )
    audit = materialize(audit, "time-forms")
    write_table(
        audit.filter("published_at IS NOT NULL AND time_form != 'standard'"),
        f"{output}/recovered",
    )
    write_table(
        audit.filter("published_at IS NULL").drop("published_at"),
        f"{output}/quarantine",
    )
    return summarize_time_formats(audit)


def quarantine_feed_rows(
    articles: DataFrame,
    keywords: DataFrame,
    quarantine_path: str,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Quarantine standardized feed rows rejected from the corpus, with the reason. Return every row's outcome."""
    outcomes = materialize(label_row_outcomes(articles, keywords, period), "outcomes")
    rejected = outcomes.filter(col("outcome") != "kept").drop("symbol")
    write_table(
        articles.select(*ARTICLE_COLUMNS).join(rejected, ["source", "ingest_seq"]),
        quarantine_path,
    )
    return outcomes


class CorpusStore:
    """An incrementally updated corpus that matches a full rebuild after every merged batch.

    Rows are flagged at ingestion, so changing the keywords or period requires a new store.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.links = KeyedTable(spark, path, LINK_STATE_SCHEMA, LINK_KEYS)

    def merge(
        self,
        batch_id: int,
        articles: DataFrame,
        keywords: DataFrame,
        period: Period = STUDY_PERIOD,
    ) -> None:
        """Insert, update and delete corpus rows in a single commit. Batches already applied are skipped."""
        if not self.links.has_applied(batch_id):
            existing_links = self.links.read(near=articles)
            self.links.upsert(
                batch_id,
                compute_link_upserts(
                    existing_links, articles, keywords, batch_id, period
                ),
            )

    def read(self) -> DataFrame:
        """Return the corpus as of the last committed merge."""
        return select_corpus_rows(self.links.read())
