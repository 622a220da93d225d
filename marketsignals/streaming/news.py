"""Streaming jobs for search responses, result pages, news feeds and articles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from marketsignals.jobs.corpus import CorpusStore
from marketsignals.operators import search
from marketsignals.operators.articles import NEWS_DAY_KEY, select_dated_articles
from marketsignals.operators.cards import (
    extract_result_cards,
    aggregate_link_occurrences,
)
from marketsignals.operators.corpus import LINK_KEYS, incomplete_reason
from marketsignals.operators.feeds import ARTICLE_COLUMNS, union_feeds
from marketsignals.operators.sentiment import ARTICLE_KEYS, Scorer, score_articles
from marketsignals.settings import STUDY_PERIOD, Period
from marketsignals.sources.keyed_table import KeyedTable
from marketsignals.sources.scratch import materialize
from marketsignals.streaming.runner import (
    AVAILABLE_NOW,
    RunningJob,
    Trigger,
    read_appended,
    start_appending,
    start_foreach_batch,
    start_upserts,
)

SEEN_LINK_SCHEMA = (
    "symbol string, url string, first_seen_at timestamp_ntz, crawl_id bigint, page_no int, title string, "
    "last_seen_at timestamp_ntz, times_seen bigint"
)

LATE_AFTER_HOURS = 24


def append_search_docs(
    responses: DataFrame,
    queries: DataFrame,
    output: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> RunningJob:
    """Append valid search documents to ``articles``, and failed or non-JSON responses to ``quarantine``."""
    parsed_df = search.parse_responses(responses)
    invalid_df = parsed_df.filter(~col("is_json")).select(*responses.columns, "verdict")
    articles_df = search.filter_valid_docs(
        search.flatten_search_json(search.with_query(parsed_df, queries))
    ).select(
        "response_id",
        "item_no",
        "symbol",
        "published_at",
        "headline",
        "snippet",
        "web_url",
    )
    sinks = {"articles": articles_df, "quarantine": invalid_df}
    streaming_queries = [
        start_appending(df, output, name, trigger) for name, df in sinks.items()
    ]
    return RunningJob(
        streaming_queries, lambda: read_appended(articles_df, output, "articles")
    )


def track_seen_links(
    pages: DataFrame, output: str, trigger: Trigger = AVAILABLE_NOW
) -> RunningJob:
    """Upsert the first-seen time, last-seen time and occurrence count per symbol and URL into ``links``."""
    table = KeyedTable(
        pages.sparkSession, f"{output}/links", SEEN_LINK_SCHEMA, LINK_KEYS
    )
    return RunningJob(
        [
            start_upserts(
                aggregate_link_occurrences(extract_result_cards(pages)),
                output,
                table,
                trigger,
            )
        ],
        table.read,
    )


def maintain_corpus(
    api_feed: DataFrame,
    web_feed: DataFrame,
    keywords: DataFrame,
    output: str,
    period: Period = STUDY_PERIOD,
    trigger: Trigger = AVAILABLE_NOW,
) -> RunningJob:
    """Merge both feed streams into ``corpus``, and append incomplete rows to ``quarantine``.

    Deduplication uses ingest sequence rather than arrival order, so the streams' relative speed does not matter.
    """
    corpus = CorpusStore(keywords.sparkSession, f"{output}/corpus")
    feeds_df = union_feeds(api_feed, web_feed)
    incomplete_df = feeds_df.select(
        *ARTICLE_COLUMNS, incomplete_reason().alias("reason")
    ).dropna(subset=["reason"])
    streaming_queries = [
        start_foreach_batch(
            feeds_df,
            output,
            lambda df, batch_id: corpus.merge(batch_id, df, keywords, period),
            trigger,
        ),
        start_appending(incomplete_df, output, "quarantine", trigger),
    ]
    return RunningJob(streaming_queries, corpus.read)


def _merge_daily_summaries(
    daily_df: DataFrame, score_names: Sequence[str]
) -> DataFrame:
    """Merge partial aggregates by symbol and news date."""
    agg_exprs = [
        F.sum(column).alias(column) for column in ("article_count", "late_articles")
    ]
    for name in score_names:
        weighted_avg = F.sum(col(f"{name}_avg") * col("article_count")) / F.sum(
            "article_count"
        )
        min_max_exprs = (
            expr(f"{stat}({name}_{stat}) AS {name}_{stat}") for stat in ("max", "min")
        )
        agg_exprs += [weighted_avg.alias(f"{name}_avg"), *min_max_exprs]
    return daily_df.groupBy(*NEWS_DAY_KEY).agg(*agg_exprs)


def maintain_daily_sentiment(
    news: DataFrame,
    scorers: Sequence[Scorer],
    output: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> RunningJob:
    """Upsert total and late article counts and each scorer's statistics per symbol and news date into ``days``.

    Streaming state holds only the article IDs seen. Each new article is scored once and merged into its daily summary.
    """
    score_names = [scorer.name for scorer in scorers]
    summary_columns = {
        f"{name}_{stat}": col(name)
        for name in score_names
        for stat in ("avg", "max", "min")
    }
    base_schema = (
        "symbol string, news_date date, article_count bigint, late_articles bigint"
    )
    schema = ", ".join([base_schema, *(f"{name} double" for name in summary_columns)])
    table = KeyedTable(news.sparkSession, f"{output}/days", schema, NEWS_DAY_KEY)

    def compute_daily_updates(batch_df: DataFrame) -> DataFrame:
        scored_df = score_articles(batch_df, scorers, keep=["late_articles"])
        incoming_df = materialize(
            _merge_daily_summaries(
                scored_df.withColumns({"article_count": lit(1), **summary_columns}),
                score_names,
            ),
            "days",
        )
        existing_df = table.read(near=incoming_df).join(
            incoming_df, list(NEWS_DAY_KEY), "left_semi"
        )
        return _merge_daily_summaries(existing_df.unionByName(incoming_df), score_names)

    is_late = expr(
        f"int(received_at > published_at + INTERVAL {LATE_AFTER_HOURS} HOURS) AS late_articles"
    )
    new_articles_df = (
        select_dated_articles(news)
        .select(*ARTICLE_KEYS, "text_for_nlp", is_late)
        .dropDuplicates(["article_id"])
    )
    return RunningJob(
        [start_upserts(new_articles_df, output, table, trigger, compute_daily_updates)],
        table.read,
    )
