"""Check that rerunning with changed input against existing output gives the same result as a fresh run."""

import math

import pytest

from marketsignals.plans import prices, study
from tests.builders import (
    POLARITIES,
    VALENCES,
    make_article,
    make_daily_bars,
    make_revision,
)
from tests.support import assert_same_rows, values, write_test_tables


@pytest.mark.parametrize(
    "query", [prices.upsert_price_bars, prices.refresh_price_features]
)
def test_rerun_applies_newer_revisions_to_existing_store(spark, tmp_path, query):
    bars = make_daily_bars("2023-03-01", [10, 10, 10])
    first_revision = make_revision(1, "2023-03-02", 11.0)
    initial_dir = write_test_tables(
        spark, tmp_path / "before", price_bars=bars, bar_revisions=[first_revision]
    )
    all_revisions = [first_revision, make_revision(2, "2023-03-02", 99.0, "2024-04-01")]
    updated_dir = write_test_tables(
        spark, tmp_path / "after", price_bars=bars, bar_revisions=all_revisions
    )

    assert values(
        query(spark, initial_dir, str(tmp_path / "store")), "close_price"
    ) == [10, 10, 11]
    rerun_df = query(spark, updated_dir, str(tmp_path / "store"))
    assert values(rerun_df, "close_price") == [10, 10, 99]
    assert_same_rows(rerun_df, query(spark, updated_dir))


def test_rerun_removes_stale_models_for_symbol_with_insufficient_data(spark, tmp_path):
    def write_inputs(name, num_b_days):
        closes = [100 + math.sin(i) for i in range(60)]
        bars = [
            *make_daily_bars("2023-03-01", closes),
            *make_daily_bars("2023-03-01", closes[:num_b_days], symbol="B"),
        ]
        lexicons = {
            "polarity_lexicon": POLARITIES,
            "valence_lexicon": VALENCES,
            "stop_words": [],
        }
        return write_test_tables(
            spark, tmp_path / name, price_bars=bars, news_articles=[], **lexicons
        )

    store_dir = str(tmp_path / "store")
    truncated_dir = write_inputs("after", 2)
    assert set(
        values(
            study.fit_linear_models(spark, write_inputs("before", 60), store_dir),
            "symbol",
        )
    ) == {"A", "B"}
    rerun_df = study.fit_linear_models(spark, truncated_dir, store_dir)
    assert set(values(rerun_df, "symbol")) == {"A"}
    assert_same_rows(rerun_df, study.fit_linear_models(spark, truncated_dir))


def test_study_refresh_matches_full_run_and_rewrites_only_changed_symbols(
    spark, tmp_path
):
    closes = [100 + math.sin(i * i) for i in range(70)]
    bars = [
        bar
        for symbol in "ABC"
        for bar in make_daily_bars("2023-11-01", closes, symbol=symbol)
    ]
    late_article = make_article(1, "good news", "2023-12-01", symbol="B") | {
        "received_at": None
    }
    lexicons = {
        "polarity_lexicon": POLARITIES,
        "valence_lexicon": VALENCES,
        "stop_words": [],
    }

    def write_inputs(name, stored_bars, revisions, news):
        tables = {
            "price_bars": stored_bars,
            "bar_revisions": revisions,
            "news_articles": news,
        }
        return write_test_tables(spark, tmp_path / name, **tables, **lexicons)

    store_dir = tmp_path / "store"
    initial_results = study.refresh_model_study(
        spark, write_inputs("first", bars, [], []), str(store_dir)
    ).toArrow()
    changed_dir = write_inputs(
        "changed",
        bars,
        [make_revision(1, "2023-11-01", 90.0)],
        [late_article, late_article],
    )
    refreshed_df = study.refresh_model_study(spark, changed_dir, str(store_dir))
    merged_dir = write_inputs(
        "merged", [*make_daily_bars("2023-11-01", [90]), *bars[1:]], [], [late_article]
    )

    metric_columns = [
        "symbol",
        "model",
        "test_r2",
        "test_mse",
        "holdout_r2",
        "holdout_mse",
    ]
    assert_same_rows(
        refreshed_df.select(metric_columns),
        study.run_model_study(spark, merged_dir).select(metric_columns),
    )
    previous_df = refreshed_df.selectExpr(
        "symbol", "model", "previous_holdout_mse AS holdout_mse"
    )
    assert_same_rows(previous_df, initial_results.select(previous_df.columns))
    assert set(values(refreshed_df, "symbol", "revised_bars", "new_articles")) == {
        ("A", 1, 0),
        ("B", 0, 1),
        ("C", 0, 0),
    }
    _, second_commit = sorted((store_dir / "study" / "current").glob("0*"))
    assert set(values(spark.read.parquet(str(second_commit)), "symbol")) == {"A", "B"}
