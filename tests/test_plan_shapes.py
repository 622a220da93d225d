"""Tests for physical plan properties that cannot be verified from query results on small tables."""

import re

import pytest
from pyspark.sql import functions as F

from marketsignals.operators import search, skew, terms, tfidf
from marketsignals.plans import collection, corpus, prices, sentiment, study, text
from marketsignals.sources.tables import read_table
from tests.support import plan_text, shuffled_columns


@pytest.fixture(autouse=True)
def large_inputs(monkeypatch):
    """Disable small-input repartitioning so that plans match those for cluster-scale tables."""
    monkeypatch.setattr(skew, "SMALL_INPUT_BYTES_PER_CORE", 0)


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (collection.flatten_search_docs, 0),
        (collection.extract_result_cards, 0),
        (corpus.standardize_feeds, 0),
        (text.daily_term_counts, 1),
        (text.daily_tfidf, 2),
        (text.daily_text_features, 2),
        (sentiment.article_polarity, 1),
        (sentiment.article_compound, 1),
        (prices.price_features, 2),
        (prices.feature_correlations, 2),
        (study.model_row_splits, 2),
        (study.approx_error_quantiles, 3),
    ],
)
def test_plan_has_expected_shuffle_count_and_no_unscalable_operators(
    spark, tables, query, shuffles
):
    plan = plan_text(query(spark, tables))
    assert len(re.findall(r"- Exchange", plan)) == shuffles
    assert not re.search(
        "BatchEvalPython|CartesianProduct|NestedLoop|SinglePartition", plan
    )


def test_scorers_share_one_scan_and_do_not_shuffle_text(spark, tables):
    plan = plan_text(sentiment.daily_sentiment(spark, tables))
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert shuffle_inputs
    assert plan.count("news_articles.parquet") == 1
    assert not any(
        re.search("text_for_nlp|title|tokens", columns) for columns in shuffle_inputs
    )


@pytest.mark.parametrize(
    ("module", "query"), [(terms, text.daily_term_counts), (tfidf, text.top_vocabulary)]
)
def test_skew_checks_measure_bytes_without_shuffling_text(
    spark, tables, monkeypatch, module, query
):
    size_checks = []

    def record_size_check(df, keys, limit, size):
        size_checks.append(df.groupBy(*keys).agg(F.sum(size)))
        return skew.split_crowded(df, keys, limit, size)

    monkeypatch.setattr(module, "split_crowded", record_size_check)
    query(spark, tables)
    assert len(size_checks) == 1
    assert "octet_length(summary" in plan_text(size_checks[0])
    assert not {"title", "summary"} & shuffled_columns(size_checks[0])


def test_tfidf_shuffles_text_once_and_ranks_with_window_function(spark, tables):
    plan = plan_text(text.daily_tfidf(spark, tables))
    assert len(re.findall(r"\) Exchange\nInput .*text_for_nlp", plan)) == 1
    assert "row_number()" in plan


def test_responses_are_shuffled_once_without_body_column(spark, tables):
    docs_df = search.extract_reachable_docs(
        *(
            read_table(spark, tables, name)
            for name in ("api_responses", "search_queries")
        )
    )
    assert len(re.findall(r"- Exchange", plan_text(docs_df))) == 1
    assert "body" not in shuffled_columns(docs_df)


def test_partial_deduplication_runs_before_each_shuffle(spark, tables):
    assert (
        len(
            re.findall(
                r"row_number\(\), \d+, Partial",
                plan_text(corpus.corpus_preview(spark, tables)),
            )
        )
        == 3
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, tables):
    assert "GreaterThanOrEqual(trade_date,2023-01-01)" in plan_text(
        prices.price_features(spark, tables)
    )
    assert "In(desk, [Business,SundayBusiness,Technology])" in plan_text(
        collection.search_archive(spark, tables)
    )
    assert "tone_label" not in plan_text(sentiment.daily_sentiment(spark, tables))
