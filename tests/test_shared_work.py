"""Tests that jobs run an expensive step only once when several results depend on it."""

from functools import partial
from itertools import product

import pytest

from marketsignals.jobs.study_store import StudyStore
from marketsignals.jobs.tuning import TextGrid, tune_text_settings
from marketsignals.operators import regression, study, tfidf
from marketsignals.operators.news_joins import daily_news_features
from marketsignals.plans import inputs
from marketsignals.settings import TextSettings
from marketsignals.sources.tables import read_table
from tests.support import assert_same_rows, data_dir, values


def record_calls(monkeypatch, module, name):
    calls, original = [], getattr(module, name)
    monkeypatch.setattr(
        module, name, lambda *args: calls.append(args) or original(*args)
    )
    return calls


@pytest.fixture
def bars_and_news(spark):
    return [
        read_table(spark, data_dir("sf0.001"), name)
        for name in ("price_bars", "news_articles")
    ]


def test_tuning_counts_terms_and_fits_once_per_grid(
    spark, bars_and_news, monkeypatch, tmp_path
):
    (bars, news), grid = bars_and_news, TextGrid((1, 2), (20, 90), (2, 3))
    count_calls = record_calls(monkeypatch, tfidf, "split_crowded")
    fit_calls = record_calls(monkeypatch, regression, "_model_input")
    trials = tune_text_settings(bars, news, [], str(tmp_path / "chosen"), grid)
    assert (len(count_calls), len(fit_calls)) == (1, 1)
    assert set(values(trials, "max_ngram", "max_terms", "components")) == set(
        product((1, 2), (20, 90), (2, 3))
    )
    for best_trial in spark.read.parquet(str(tmp_path / "chosen")).collect():
        assert set(best_trial.coefficients) == set(
            study.build_news_model_specs("tfidf", components=best_trial.components)[
                1
            ].features
        )

    single_config_dataset = study.study_rows(
        bars, daily_news_features(news, stop_words=[], text=TextSettings((1, 1), 20, 2))
    )
    expected = study.compute_model_metrics(
        study.fit_and_score(
            single_config_dataset,
            study.build_news_model_specs("tfidf", components=2)[1:],
        )
    )
    actual = trials.filter("max_ngram = 1 AND max_terms = 20 AND components = 2")
    error_columns = ["test_mse", "holdout_mse"]
    assert_same_rows(
        actual.select("symbol", *error_columns),
        expected.select("symbol", *error_columns),
    )


def test_study_store_gets_models_and_predictions_from_single_fit(
    spark, bars_and_news, monkeypatch, tmp_path
):
    scorers = inputs.load_scorers(spark, data_dir("sf0.001"), "polarity", "compound")
    store = StudyStore(
        spark,
        str(tmp_path),
        partial(daily_news_features, scorers=scorers, stop_words=[]),
    )
    fit_calls = record_calls(monkeypatch, regression, "_model_input")
    store.refresh(*bars_and_news)
    models = store.read().collect()
    assert (len(fit_calls), {model.model for model in models}) == (1, set(study.MODELS))
    for model in models:
        squared_errors = [
            (day.close_price - day.predicted_close) ** 2 for day in model.holdout
        ]
        assert model.holdout_mse == pytest.approx(
            sum(squared_errors) / len(squared_errors)
        )
