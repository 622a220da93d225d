"""Streaming tests that run each job once per input batch and replay a batch to simulate crash recovery."""

import math
import random
from uuid import uuid4

import pytest
from pyspark.sql.functions import expr

from marketsignals.operators.bars import (
    PRICE_FEATURE_COLUMNS,
    compute_price_features,
    trading_day_window,
)
from marketsignals.operators.sentiment_rules import compound_scorer
from marketsignals.operators.study import MODELS, fit_models, score_models, study_rows
from marketsignals.sources.scratch import materialize
from marketsignals.streaming import news, prices
from marketsignals.streaming.runner import read_landing_stream
from tests import builders as rows
from tests.support import assert_same_rows, make_df, moment, values


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a runner that lands each batch (table name to rows) and calls ``start_job`` on the input streams."""

    def run(start_job, *batches):
        for batch_index, batch in enumerate(batches):
            for table, records in batch.items():
                make_df(spark, table, records).coalesce(1).write.parquet(
                    str(tmp_path / table / uuid4().hex)
                )
            if batch_index == 1:
                # Simulate a crash: the first batch was written but never committed to the checkpoint.
                for commit in (tmp_path / "output" / "_checkpoints").glob(
                    "*/commits/*"
                ):
                    commit.unlink()
            streams = [
                read_landing_stream(spark, str(tmp_path / table), table)
                for table in batches[0]
            ]
            result = start_job(*streams, output=str(tmp_path / "output")).wait()
        return result

    return run


def read_quarantine(spark, tmp_path):
    return spark.read.parquet(
        str(tmp_path / "output" / "quarantine"), recursiveFileLookup=True
    )


def test_appends_search_docs_and_quarantines_failed_responses(spark, deliver, tmp_path):
    queries = make_df(spark, "search_queries", [(1, "A", "acme")])
    valid_body = rows.make_response_body(
        [rows.make_search_doc("u"), rows.make_search_doc(None)]
    )
    # The truncated response body is a synthetic case.
    first_batch = [
        rows.make_response(1, 0, valid_body),
        rows.make_response(2, 1, valid_body[:20]),
        rows.make_response(3, 1, valid_body, status=429),
    ]
    second_batch = [
        rows.make_response(4, 1, valid_body),
        rows.make_response(5, 2, rows.make_response_body([])),
        rows.make_response(6, 0, valid_body, query_id=9),
    ]
    docs = deliver(
        lambda responses, output: news.append_search_docs(responses, queries, output),
        {"api_responses": first_batch},
        {"api_responses": second_batch},
    )
    assert values(docs, "response_id", "item_no", "symbol", "web_url") == [
        (1, 0, "A", "u"),
        (4, 0, "A", "u"),
    ]
    assert values(read_quarantine(spark, tmp_path), "response_id", "verdict") == [
        (2, "malformed"),
        (3, "rate_limited"),
    ]


def test_late_page_updates_first_seen_record(deliver):
    cards = [rows.card("/a", "Later"), rows.card("/a"), rows.card("/b", "B")]
    links = deliver(
        news.track_seen_links,
        {"web_pages": [rows.make_page(1, cards, 1, "2024-02-02")]},
        {
            "web_pages": [
                rows.make_page(
                    99, [rows.card("/a", None), rows.card(None)], 2, "2024-02-01"
                )
            ]
        },
    )
    assert values(
        links, "times_seen", "first_seen_at", "crawl_id", "title", "last_seen_at"
    ) == [
        (1, moment("2024-02-02"), 1, "B", moment("2024-02-02")),
        (3, moment("2024-02-01"), 2, None, moment("2024-02-02")),
    ]


def test_api_row_replaces_earlier_web_row(spark, deliver, tmp_path):
    keywords = make_df(spark, "topic_keywords", rows.KEYWORDS)
    web_rows = [
        rows.web_row(1, "u1", "Acme A"),
        rows.web_row(2, "u2", "Acme A"),
        rows.web_row(3, "u3", " "),
    ]
    corpus = deliver(
        lambda api, web, output: news.maintain_corpus(api, web, keywords, output),
        {"api_feed": [], "web_feed": web_rows},
        {"api_feed": [rows.api_row(9, "u1", "Acme B")]},
    )
    assert values(corpus, "url", "source", "title") == [
        ("u1", "api", "Acme B"),
        ("u2", "web", "Acme A"),
    ]
    assert values(read_quarantine(spark, tmp_path), "ingest_seq", "reason") == [
        (3, "no_title")
    ]


def test_late_and_duplicate_articles_are_counted_once(spark, deliver):
    scorers = [compound_scorer(make_df(spark, "valence_lexicon", rows.VALENCES))]
    positive_article = rows.make_article(1, "good", received_at=moment("2023-03-02"))
    daily_sentiment = deliver(
        lambda articles, output: news.maintain_daily_sentiment(
            articles, scorers, output
        ),
        {
            "news_articles": [
                positive_article,
                positive_article,
                rows.make_article(2, "good"),
                rows.make_article(3, "plain", "2023-03-05"),
            ]
        },
        {
            "news_articles": [
                positive_article,
                rows.make_article(4, "bad", received_at=moment("2023-03-02 00:00:01")),
            ]
        },
        {"news_articles": [positive_article]},
    )
    assert values(
        daily_sentiment,
        "article_count",
        "late_articles",
        "compound_avg",
        "compound_max",
        "compound_min",
    ) == [
        (1, 0, 0.0, 0.0, 0.0),
        (3, 1, pytest.approx(0.4588 / 3), 0.4588, -0.4588),
    ]


def test_keeps_latest_fetched_revision_regardless_of_arrival_order(
    spark, deliver, tmp_path
):
    first_batch = [
        rows.make_revision(1, "2023-01-03", 10.0, "2024-03-02", open_price=math.inf),
        rows.make_revision(2, "2023-01-03", 0.0),
    ]
    bars = deliver(
        prices.maintain_latest_revisions,
        {"bar_revisions": first_batch},
        {
            "bar_revisions": [
                rows.make_revision(3, "2023-01-03", 12.0),
                rows.make_revision(4, "2023-01-04", math.nan),
            ]
        },
    )
    latest = values(
        bars, "revision_id", "open_price", "revisions", "lowest_close", "highest_close"
    )
    assert latest == [(1, None, 2, 10, 12)]
    assert values(read_quarantine(spark, tmp_path), "revision_id") == [2, 4]


def test_articles_join_bars_regardless_of_arrival_order(deliver):
    first_article = rows.make_article(1, "early", "2023-03-01 23:00:00")
    second_article = rows.make_article(2, "late", "2023-03-02")
    early_bar = rows.make_bar("2023-03-02", 2.0)
    pairs = deliver(
        prices.pair_articles_with_bars,
        {
            "news_articles": [
                first_article,
                rows.make_article(3, "no close", "2023-03-03"),
            ],
            "price_bars": [early_bar, early_bar],
        },
        {
            "news_articles": [first_article, second_article],
            "price_bars": [early_bar, rows.make_bar("2023-03-03", math.nan)],
        },
        {
            "news_articles": [second_article],
            "price_bars": [rows.make_bar("2023-03-01", 1.0, open_price=1.5)],
        },
    )
    assert values(pairs, "article_id", "close_price", "open_close_diff") == [
        (1, 1.0, 0.5),
        (2, 2.0, 0.0),
    ]


def test_join_uses_no_state_store_and_writes_each_pair_once(spark, deliver, tmp_path):
    early_article = rows.make_article(1, "early", "2023-03-01")
    late_article = rows.make_article(2, "late", "2023-03-02")
    first_bar = rows.make_bar("2023-03-01", 1.0)
    second_bar = rows.make_bar("2023-03-02", 2.0)
    deliver(
        prices.pair_articles_with_bars,
        {"news_articles": [early_article, early_article], "price_bars": [second_bar]},
        {"news_articles": [late_article, late_article], "price_bars": [first_bar]},
        {
            "news_articles": [early_article, late_article],
            "price_bars": [first_bar, second_bar],
        },
    )
    assert not list((tmp_path / "output" / "_checkpoints").glob("*/state"))
    stored_pairs = spark.read.parquet(
        str(tmp_path / "output" / "pairs"), recursiveFileLookup=True
    )
    assert values(stored_pairs, "article_id", "close_price") == [(1, 1.0), (2, 2.0)]


@pytest.fixture(scope="module")
def scattered_bars():
    """Return three batches of out-of-order bars with duplicates, missing values and a symbol with too few rows to fit."""
    rng = random.Random(2)
    bars = rows.make_daily_bars("2023-11-01", [rng.uniform(50, 60) for _ in range(80)])
    bars = [
        bar | {"open_price": rng.uniform(50, 60), "volume": rng.randrange(1, 99)}
        for bar in bars
    ]
    bars[65]["high_price"], bars[70]["close_price"] = None, math.nan
    bars += rows.make_daily_bars("2023-12-30", range(1, 12), symbol="B")
    late_bar = bars.pop(75)
    rng.shuffle(bars)
    return [bars[:50], bars[40:], [late_bar]]


def test_late_bars_update_price_features(spark, deliver, scattered_bars):
    features = deliver(
        prices.maintain_price_features,
        *({"price_bars": bars} for bars in scattered_bars),
    )
    expected = compute_price_features(
        make_df(spark, "price_bars", [bar for bars in scattered_bars for bar in bars])
    )
    assert_same_rows(
        features.select(*PRICE_FEATURE_COLUMNS), expected.select(*PRICE_FEATURE_COLUMNS)
    )


def test_late_bars_update_predictions_and_running_mae(spark, deliver, scattered_bars):
    dataset = study_rows(
        make_df(spark, "price_bars", [bar for bars in scattered_bars for bar in bars])
    )
    models = materialize(fit_models(dataset, [MODELS["base"], MODELS["ema"]]), "models")
    predictions = deliver(
        lambda bars, output: prices.maintain_predictions(bars, models, output),
        *({"price_bars": bars} for bars in scattered_bars),
    )
    expected = score_models(dataset, models, MODELS["ema"].features).filter(
        "model = 'ema' AND split = 'holdout'"
    )
    running_mae = expr("avg(abs(predicted_close - close_price))").over(
        trading_day_window()
    )
    assert predictions.count() == 17
    assert_same_rows(
        predictions,
        expected.withColumn("running_mae", running_mae).select(predictions.columns),
    )
