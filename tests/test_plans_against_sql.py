"""Check that every query expressible in SQL returns the same rows as its reference SQL."""

import pytest

from marketsignals.operators import skew
from marketsignals.plans import (
    collection,
    collection_sql,
    corpus,
    corpus_sql,
    pooled,
    pooled_sql,
    prices,
    prices_sql,
    sentiment,
    sentiment_sql,
    study,
    study_sql,
    text,
    text_sql,
)
from tests.support import assert_same_rows, run_sql

REFERENCE_SQL = {
    collection.plan_search_windows: collection_sql.SEARCH_WINDOWS,
    collection.flatten_search_docs: collection_sql.SEARCH_DOCS,
    collection.search_chain_stops: collection_sql.SEARCH_CHAIN_STOPS,
    collection.search_coverage: collection_sql.SEARCH_COVERAGE,
    collection.resume_search_requests: collection_sql.UNFINISHED_SEARCHES,
    collection.collect_api_articles: collection_sql.API_ARTICLES,
    collection.search_archive: collection_sql.ARCHIVE_MATCHES,
    corpus.standardize_feeds: corpus_sql.STANDARD_FEEDS,
    corpus.build_news_corpus: corpus_sql.NEWS_CORPUS,
    corpus.feed_row_outcomes: corpus_sql.FEED_ROW_OUTCOMES,
    corpus.corpus_stage_counts: corpus_sql.CORPUS_STAGE_COUNTS,
    corpus.corpus_source_counts: corpus_sql.CORPUS_SOURCE_COUNTS,
    corpus.corpus_preview: corpus_sql.CORPUS_PREVIEW,
    corpus.feed_overlap: corpus_sql.FEED_OVERLAP,
    corpus.duplicate_story_groups: corpus_sql.STORY_GROUPS,
    prices.scan_prices: prices_sql.STUDY_BARS,
    prices.price_features: prices_sql.PRICE_FEATURES,
    prices.long_series_features: prices_sql.LONG_SERIES_FEATURES,
    prices.audit_price_bars: prices_sql.BAR_AUDIT,
    prices.upsert_price_bars: prices_sql.REVISED_BARS,
    prices.refresh_price_features: prices_sql.REFRESHED_FEATURES,
    prices.naive_forecast_metrics: prices_sql.NAIVE_FORECAST_METRICS,
    prices.feature_correlations: prices_sql.FEATURE_CORRELATIONS,
    text.prepare_news: text_sql.PREPARED_NEWS,
    text.tag_all_symbols: text_sql.SYMBOL_TAGS,
    text.keyword_match_audit: text_sql.KEYWORD_AUDIT,
    text.symbol_co_mentions: text_sql.SYMBOL_CO_MENTIONS,
    text.daily_news_text: text_sql.DAILY_NEWS_TEXT,
    text.daily_term_counts: text_sql.DAILY_TERM_COUNTS,
    text.top_vocabulary: text_sql.TOP_VOCABULARY,
    text.daily_tfidf: text_sql.DAILY_TFIDF,
    text.frozen_vocabulary_tfidf: text_sql.FROZEN_VOCABULARY_TFIDF,
    text.approx_top_terms: text_sql.MONTHLY_TOP_TERMS,
    sentiment.article_polarity: sentiment_sql.ARTICLE_POLARITY,
    sentiment.article_compound: sentiment_sql.ARTICLE_COMPOUND,
    sentiment.daily_sentiment: sentiment_sql.DAILY_SENTIMENT,
    sentiment.bars_with_sentiment: sentiment_sql.BARS_WITH_SENTIMENT,
    sentiment.bars_with_market_news: sentiment_sql.BARS_WITH_MARKET_NEWS,
    sentiment.roll_news_to_trading_days: sentiment_sql.ROLLED_FORWARD_NEWS,
    sentiment.session_sentiment: sentiment_sql.SESSION_SENTIMENT,
    sentiment.sentiment_return_lead_lag: sentiment_sql.SENTIMENT_LEAD_LAG,
    sentiment.news_burst_returns: sentiment_sql.NEWS_BURSTS,
    sentiment.scorer_agreement: sentiment_sql.SCORER_AGREEMENT,
    sentiment.topic_sentiment_by_month: sentiment_sql.TOPIC_SENTIMENT,
    study.model_row_splits: study_sql.MODEL_ROW_SPLITS,
    pooled.next_day_examples: pooled_sql.NEXT_DAY_EXAMPLES,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, tables, database, query):
    expected = run_sql(database, REFERENCE_SQL[query])
    assert expected.num_rows > 0
    assert_same_rows(query(spark, tables), expected)


@pytest.mark.parametrize(
    "query",
    [
        collection.search_archive,
        corpus.duplicate_story_groups,
        text.tag_all_symbols,
        text.keyword_match_audit,
    ],
    ids=lambda query: query.__name__,
)
def test_query_matches_reference_sql_when_inputs_exceed_broadcast_threshold(
    spark, tables, database, monkeypatch, query
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "SMALL_INPUT_BYTES_PER_CORE", 0)
    assert_same_rows(query(spark, tables), run_sql(database, REFERENCE_SQL[query]))


def test_approx_distinct_urls_is_within_five_percent(spark, tables, database):
    estimated_df = corpus.approx_distinct_urls(spark, tables)
    actual_df = estimated_df.withColumn(
        "distinct_urls", estimated_df.distinct_urls.cast("double")
    )
    assert_same_rows(
        actual_df, run_sql(database, corpus_sql.EXACT_DISTINCT_URLS), rtol=0.05
    )
