"""Query tests on small inputs with hand-computed expected values. Each test covers a boundary case."""

import math
from datetime import timedelta

import pytest

from marketsignals.plans import collection, corpus, pooled, prices, sentiment, text
from tests.builders import (
    KEYWORDS,
    POLARITIES,
    VALENCES,
    api_row,
    make_article,
    make_bar,
    make_daily_bars,
    web_row,
)
from tests.support import parse_date, values, write_test_tables

# Compound score of a text whose only lexicon match has valence 2: 2 / sqrt(2² + 15).
GOOD = 0.4588


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given tables and the default word lists."""
    default_tables = {
        "polarity_lexicon": POLARITIES,
        "valence_lexicon": VALENCES,
        "stop_words": [("the",)],
        "topic_keywords": KEYWORDS,
    }
    return lambda query, **tables: query(
        spark, write_test_tables(spark, tmp_path, **default_tables | tables)
    )


def approx_rows(*rows):
    return [pytest.approx(row, abs=1e-9) for row in rows]


def test_search_windows_cover_whole_months(run):
    windows_df = run(
        collection.plan_search_windows, search_queries=[(1, "A", '"ada vole"')]
    )
    bounds = values(windows_df, "month_bucket", "begin_date", "end_date", "query_text")
    assert len(bounds) == 13
    assert bounds[1] == ("2023-02", "20230201", "20230228", '"ada vole"')
    assert bounds[-1] == ("2024-01", "20240101", "20240131", '"ada vole"')


def test_source_counts_rank_api_first_on_ties(run):
    api = [api_row(1, "u1", "Acme and Vole")]
    web = [
        web_row(1, "u1", "Acme again"),
        web_row(2, "u2", "Vole"),
        web_row(3, "u3", "Weather"),
    ]
    counts_df = run(corpus.corpus_source_counts, api_feed=api, web_feed=web)
    assert values(counts_df, *counts_df.columns) == [
        ("A", "api", 1, 1, 1, 1),
        ("A", "web", 1, 0, 1, 2),
    ]


def test_preview_breaks_ties_by_source_and_limits_to_ten_rows(run):
    api = [api_row(n, f"a{n}", f"Acme {n}") for n in (9, 8)]
    web = [
        web_row(n, f"w{n}", f"Vole {n}", "2023-02-01" if n == 9 else "2023-03-01")
        for n in range(10)
    ]
    preview_df = run(corpus.corpus_preview, api_feed=api, web_feed=web)
    assert values(preview_df, "row_no", "url") == list(
        enumerate("w9 a8 a9 w0 w1 w2 w3 w4 w5 w6".split(), start=1)
    )


def test_feed_overlap_matches_by_url_timestamp_and_date(run):
    api = [
        api_row(1, "u1", "One"),
        api_row(2, "u2", "Two", "2023-03-01 23:59:59"),
        api_row(3, "u3", "Three", None),
    ]
    web = [
        web_row(1, "u1", "One"),
        web_row(2, "U2", "Two"),
        web_row(3, "u3", "Three"),
        web_row(4, "u3", "Three"),
    ]
    overlap_df = run(corpus.feed_overlap, api_feed=api, web_feed=web)
    assert values(overlap_df, *overlap_df.columns) == [("A", 2, 3, 1, 1, 2)]


def test_approx_distinct_urls_counts_each_url_once_per_group(run):
    api = [
        api_row(1, "u1", None, "2023-03-31 23:59:59"),
        api_row(2, "u1", None, "2023-04-01"),
        api_row(3, " ", None),
    ]
    estimates_df = run(
        corpus.approx_distinct_urls, api_feed=api, web_feed=[web_row(1, "U1", None)]
    )
    assert values(estimates_df, *estimates_df.columns) == [
        ("all", "2023-03", 2, 2),
        ("all", "2023-04", 1, 1),
        ("all", "all", 3, 2),
        ("api", "2023-03", 1, 1),
        ("api", "2023-04", 1, 1),
        ("api", "all", 2, 1),
        ("web", "2023-03", 1, 1),
        ("web", "all", 1, 1),
    ]


def test_naive_forecast_spans_year_boundary(run):
    metrics_df = run(
        prices.naive_forecast_metrics,
        price_bars=make_daily_bars("2023-12-28", [1, 2, 4, 6, 9]),
    )
    expected = approx_rows(
        ("fit", 3, 5 / 3, 3, 3**0.5, 1 - 9 / 8), ("holdout", 1, 3, 9, 3, None)
    )
    assert values(metrics_df, *metrics_df.columns[1:]) == expected


def test_feature_correlations_exclude_warmup_rows(run):
    correlations_df = run(
        prices.feature_correlations,
        price_bars=make_daily_bars("2023-12-10", range(1, 30)),
    )
    assert values(correlations_df, "rows_used") == [3] * 55
    close_correlations = dict(
        values(
            correlations_df.filter("feature_a = 'close_price'"),
            "feature_b",
            "correlation",
        )
    )
    assert [
        close_correlations[name] for name in ("sma_20", "sma_10", "high_low_range")
    ] == pytest.approx([1, 1, None])


NEWS = [
    *[make_article(2, " Two ", "2023-03-01 23:59:59", summary=" a  b")] * 2,
    make_article(1, None, "2023-03-01 23:59:59", summary="One"),
    make_article(3, "One", "2023-03-01"),
    make_article(4, "Next", "2023-03-02"),
    make_article(5, " ", summary=""),
    make_article(6, "Undated", None),
]


def test_prepare_news_trims_text_and_drops_invalid_and_duplicate_rows(run):
    actual = values(
        run(text.prepare_news, news_articles=NEWS), "article_id", "text_for_nlp"
    )
    assert actual == [(1, "One"), (2, "Two a  b"), (3, "One"), (4, "Next")]


def test_daily_text_is_ordered_by_timestamp_then_id(run):
    actual = values(
        run(text.daily_news_text, news_articles=NEWS),
        "news_date",
        "article_count",
        "combined_text",
    )
    assert actual == [
        (parse_date("2023-03-01"), 3, "One One Two a  b"),
        (parse_date("2023-03-02"), 1, "Next"),
    ]


def test_frozen_vocabulary_ignores_unseen_terms_and_dates_after_holdout(run):
    titles_by_date = {
        "2023-01-01": "aa",
        "2023-12-31": "aa bb",
        "2024-01-01": "bb cc aa the aa",
        "2024-02-01": "aa",
    }
    news = [
        make_article(i, title, date)
        for i, (date, title) in enumerate(titles_by_date.items())
    ]
    rare_idf = 1 + math.log(3 / 2)
    weights = values(
        run(text.frozen_vocabulary_tfidf, news_articles=news), "term", "weight"
    )
    assert weights == approx_rows(
        ("aa", 2 / math.hypot(2, rare_idf)), ("bb", rare_idf / math.hypot(2, rare_idf))
    )


def test_market_news_includes_symbols_without_bars_and_lags_by_news_day(run):
    news = [
        make_article(1, "good", "2022-12-31"),
        make_article(2, "bad", "2023-01-02", symbol="B"),
    ]
    news.append(make_article(3, "plain", "2023-01-02"))
    daily_df = run(
        sentiment.bars_with_market_news,
        price_bars=make_daily_bars("2023-01-01", [1, 2]),
        news_articles=news,
    )
    assert values(daily_df, *daily_df.columns[2:]) == approx_rows(
        (1, 0, 0, 0, 0, 0, 0), (2, 2, -GOOD / 2, 0, -GOOD, 1, GOOD)
    )


def test_first_session_starts_at_last_close_before_period(run):
    bars = [make_bar(date, 1.0) for date in ("2022-12-30", "2023-01-03", "2023-01-04")]
    # During standard time, the New York market closes at 21:00 UTC.
    timestamps = [
        "2022-12-30 20:59:59",
        "2022-12-30 21:00:00",
        "2023-01-03 20:59:59",
        "2023-01-03 21:00:00",
    ]
    news = [
        make_article(i, "good", timestamp) for i, timestamp in enumerate(timestamps)
    ]
    sessions_df = run(sentiment.session_sentiment, price_bars=bars, news_articles=news)
    assert values(sessions_df, "trade_date", "article_count") == [
        (parse_date("2023-01-03"), 2),
        (parse_date("2023-01-04"), 1),
    ]


def test_lead_lag_detects_sentiment_leading_returns_by_one_day(run):
    news = [make_article(1, "good", "2023-03-01"), make_article(2, "bad", "2023-03-02")]
    lead_lag_df = run(
        sentiment.sentiment_return_lead_lag,
        price_bars=make_daily_bars("2023-03-01", [2, 4, 2]),
        news_articles=news,
    )
    actual = values(
        lead_lag_df.filter("scorer = 'compound'"), "shift", "pairs", "correlation"
    )
    assert actual == approx_rows((0, 1, None), (1, 2, 1), (2, 1, None))


def test_news_burst_requires_twenty_prior_days_and_three_articles(run):
    dates = [
        str(parse_date("2023-03-01") + timedelta(offset))
        for offset in [19] * 3 + [20] * 3 + [21] * 2
    ]
    news = [make_article(i, "good", date) for i, date in enumerate(dates)]
    bars = make_daily_bars("2023-03-01", [10] * 20 + [12, 9])
    bursts_df = run(sentiment.news_burst_returns, price_bars=bars, news_articles=news)
    assert values(bursts_df, *bursts_df.columns[2:]) == approx_rows(
        (3, 3 / 20, GOOD, 0.2, -0.25, None)
    )


def test_two_neutral_scores_count_as_agreement(run):
    timestamps_by_title = {
        "good": "2023-03-01",
        "plain": "2023-03-31 23:59:59",
        "never good": "2023-04-01",
    }
    news = [
        make_article(i, title, timestamp, source="api")
        for i, (title, timestamp) in enumerate(timestamps_by_title.items())
    ]
    monthly_df = run(sentiment.scorer_agreement, news_articles=news)
    assert values(monthly_df, *monthly_df.columns[2:]) == approx_rows(
        (1, 0, 1, 0.6, -0.357, None), (2, 2, 0, 0.3, GOOD / 2, 1)
    )


def test_topic_share_denominator_includes_untagged_articles(run):
    news = [
        make_article(1, "Acme model y good, Vole"),
        make_article(2, "benevolent"),
        make_article(3, "weather"),
        make_article(4, "b.z"),
    ]
    topics_df = run(sentiment.topic_sentiment_by_month, news_articles=news)
    expected = approx_rows(("company", 1, 0.25, GOOD), ("leader", 2, 0.5, GOOD / 2))
    assert values(topics_df, "topic", "articles", "share", "compound_avg") == expected


def test_examples_are_split_by_target_date(run):
    bars = make_daily_bars("2023-12-25", [10] * 6 + [21, 42])
    examples_df = run(
        pooled.next_day_examples,
        price_bars=bars,
        news_articles=[make_article(1, "good", "2023-12-31")],
    )
    actual = values(
        examples_df,
        "split",
        "next_return",
        "return_5",
        "ema_gap_10",
        "log_articles",
        "polarity_avg",
    )
    assert actual == approx_rows(
        ("holdout", 1, 1.1, 21 / 12 - 1, math.log(2), 0.6), ("train", 1.1, 0, 0, 0, 0)
    )


def test_topic_flags_cover_all_topics_of_symbol(run):
    keyword_rows = [*KEYWORDS, ("A", "Rival", "zed"), ("A", "rival", "")]
    api = [api_row(1, "u1", "Zed wins"), api_row(2, "u2", "Weather")]
    flags_df = run(
        corpus.flag_corpus_topics,
        api_feed=api,
        web_feed=[],
        topic_keywords=keyword_rows,
    )
    assert values(flags_df, "topic", "is_related") == [
        ("Rival", 1),
        ("company", 0),
        ("leader", 0),
        ("rival", 0),
    ]
