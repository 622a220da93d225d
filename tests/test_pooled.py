"""Tests for models pooled across symbols. Exact fits are checked against NumPy, learned models by holdout metrics."""

import json

import numpy as np
import pandas as pd
import pytest

from marketsignals.jobs.learning import (
    train_boosted_returns,
    train_direction_classifier,
    train_tone_scorer,
)
from marketsignals.operators.learners import (
    build_direction_examples,
    fit_direction_model,
)
from marketsignals.operators.pooled import PRICE_SIGNALS, SIGNALS
from marketsignals.operators.terms import build_daily_documents
from marketsignals.plans import pooled, pooled_sql
from marketsignals.settings import TextSettings
from tests.builders import make_article, make_articles_df, make_news_df
from tests.support import (
    with_edge_case_tables,
    assert_same_rows,
    data_dir,
    parse_date,
    make_df,
    plan_text,
    run_sql,
    values,
)


@pytest.fixture(scope="module")
def examples(database):
    return run_sql(database, pooled_sql.NEXT_DAY_EXAMPLES).to_pandas()


def report(output_dir):
    return json.loads((output_dir / "_report.json").read_text())


@with_edge_case_tables
def test_pooled_least_squares_matches_numpy(spark, tables, examples, tmp_path):
    design_pdf = examples.assign(intercept=1.0)
    metrics = []
    coefficients = []
    train = design_pdf[design_pdf.split == "train"]
    for model, terms in {
        "price": ["intercept", *PRICE_SIGNALS],
        "price_news": ["intercept", *SIGNALS],
    }.items():
        weights = np.linalg.lstsq(train[terms], train.next_return)[0]
        coefficients += [
            (model, term, value) for term, value in zip(terms, weights, strict=True)
        ]
        for split, group in design_pdf.groupby("split"):
            error = group[terms] @ weights - group.next_return
            mse = (error**2).mean()
            metrics.append(
                (
                    model,
                    split,
                    len(group),
                    error.abs().mean(),
                    mse,
                    1 - mse / group.next_return.var(ddof=0),
                )
            )
    metrics_df = pooled.pooled_return_model(spark, tables, str(tmp_path))
    assert_same_rows(metrics_df, pd.DataFrame(metrics, columns=metrics_df.columns))
    model_df = spark.read.parquet(str(tmp_path / "model"))
    assert_same_rows(model_df, pd.DataFrame(coefficients, columns=model_df.columns))


@with_edge_case_tables
def test_lasso_satisfies_optimality_conditions(spark, tables, examples):
    train = examples[examples.split == "train"][[*SIGNALS, "next_return"]]
    train = (train - train.mean()) / train.std(ddof=0)
    lasso_path = pooled.sparse_feature_selection(spark, tables).toArrow().to_pandas()
    assert len(lasso_path) == 24
    for penalty, group in lasso_path.groupby("penalty"):
        slopes = group.set_index("feature").coefficient
        negative_gradient = (
            train[slopes.index].T
            @ (train.next_return - train[slopes.index] @ slopes)
            / len(train)
        )
        np.testing.assert_allclose(
            negative_gradient[slopes != 0],
            penalty * np.sign(slopes[slopes != 0]),
            atol=1e-9,
        )
        assert (negative_gradient[slopes == 0].abs() <= penalty).all()


def test_boosted_trees_beat_mean_baseline_without_overfitting(
    spark, tables, examples, tmp_path
):
    predictions = (
        pooled.boosted_return_forecast(spark, tables, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    assert len(predictions) == len(examples)
    train_mean = predictions[predictions.split == "train"].next_return.mean()
    errors = (
        predictions.next_return - predicted
        for predicted in (predictions.predicted_return, train_mean)
    )
    mse, baseline_mse = (
        (error**2).groupby(predictions.split).mean() for error in errors
    )
    assert mse["train"] <= 0.99 * baseline_mse["train"]
    assert mse["holdout"] <= 1.1 * baseline_mse["holdout"]
    assert report(tmp_path) == pytest.approx(
        {"train_mse": mse["train"], "holdout_mse": mse["holdout"]}
    )


def test_boosted_trees_are_independent_of_holdout_rows_and_partitioning(
    spark, tmp_path
):
    def get_train_predictions(num_rows, num_partitions):
        signal_exprs = (f"sin(id * {i}.7) AS {name}" for i, name in enumerate(SIGNALS))
        split_expr = "IF(id < 12000, 'train', 'holdout') AS split"
        base_exprs = [
            "string(id) AS symbol",
            "DATE '2023-01-03' AS trade_date",
            split_expr,
        ]
        examples_df = spark.range(0, num_rows, 1, num_partitions).selectExpr(
            *base_exprs, *signal_exprs, "return_1 + cos(id) AS next_return"
        )
        return train_boosted_returns(
            examples_df, str(tmp_path / str(num_rows))
        ).rows.where("split = 'train'")

    assert_same_rows(get_train_predictions(15_000, 5), get_train_predictions(12_000, 2))


def test_direction_classifier_handles_oversized_days_and_days_without_terms(
    spark, tmp_path
):
    titles = ["orders soar", "plant fire", "?"]
    dates = {"train": "2023-03-01", "holdout": "2024-01-03"}
    days = [(f"S{i}", split, titles[i % 3]) for i in range(12) for split in dates]
    rows = [
        make_article(10 * i + copy_index, title, dates[split], symbol=symbol)
        for i, (symbol, split, title) in enumerate(days)
        for copy_index in range(1 + 2 * (i % 5 == 0))
    ]
    outcomes = [
        (symbol, parse_date(dates[split]), split, float(title == titles[0]))
        for symbol, split, title in days
    ]
    examples_df = make_df(
        spark,
        "symbol string, trade_date date, split string, next_return double",
        outcomes,
    )
    documents = build_daily_documents(
        make_news_df(spark, rows), [], TextSettings(max_bytes=90)
    )
    result = train_direction_classifier(documents, examples_df, str(tmp_path))
    assert (result.rows.count(), result.report["holdout_auc"]) == (len(days), 1)


def test_direction_weights_are_aggregated_without_materializing_day_term_rows(spark):
    news_df = make_news_df(
        spark,
        [make_article(1, "aa bb", symbol="up"), make_article(2, "aa", symbol="down")],
    )
    outcomes = [
        ("up", parse_date("2023-03-01"), "train", 1.0),
        ("down", parse_date("2023-03-01"), "train", -1.0),
    ]
    examples_df = make_df(
        spark,
        "symbol string, trade_date date, split string, next_return double",
        outcomes,
    )
    model_df = fit_direction_model(
        build_direction_examples(build_daily_documents(news_df, []), examples_df)
    )
    unique_weight = 0.5 / 3**0.5 / (0.25 / 3 + 20)
    shared_weight = (0.5 / 3**0.5 - 0.5) / (0.25 * 4 / 3 + 20)
    assert dict(values(model_df, "term", "weight")) == pytest.approx(
        {None: 0, "aa": shared_weight, "aa bb": unique_weight, "bb": unique_weight}
    )
    assert "Scan parquet" not in plan_text(model_df)


def test_direction_classifier_meets_auc_threshold_on_each_split(spark, tmp_path):
    predictions = (
        pooled.news_direction_classifier(spark, data_dir("sf0.1"), str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    assert predictions.up_probability.between(0, 1).all()
    for split, group in predictions.groupby("split"):
        num_up = group.went_up.sum()
        num_down = (~group.went_up).sum()
        auc = (
            group.up_probability.rank()[group.went_up].sum() - num_up * (num_up + 1) / 2
        ) / (num_up * num_down)
        assert auc >= 0.56
        assert report(tmp_path)[f"{split}_auc"] == pytest.approx(auc)


def test_tone_scorer_beats_majority_class_baseline_on_holdout(spark, tables, tmp_path):
    predictions = (
        pooled.learned_article_tone(spark, tables, str(tmp_path)).toArrow().to_pandas()
    )
    assert predictions.article_id.is_unique
    assert predictions.predicted_tone.isin([-1, 0, 1]).all()
    holdout = predictions[predictions.split == "holdout"]
    majority_label = predictions[predictions.split == "train"].tone_label.mode()[0]
    accuracy = (holdout.predicted_tone == holdout.tone_label).mean()
    assert accuracy >= (holdout.tone_label == majority_label).mean() + 0.2
    assert report(tmp_path)["holdout_accuracy"] == pytest.approx(accuracy)


@pytest.mark.parametrize(("train_label", "prediction"), [(None, 0), (7, 0), (1, 1)])
def test_tone_scorer_ignores_holdout_and_invalid_labels(
    spark, tmp_path, train_label, prediction
):
    labelled_rows = [
        make_article(1, "fine", tone_label=train_label),
        make_article(2, "grim", "2024-01-01", tone_label=-1),
    ]
    rows = [*labelled_rows, make_article(3, "?")]
    assert (
        values(
            train_tone_scorer(make_articles_df(spark, rows), str(tmp_path)).rows,
            "predicted_tone",
        )
        == [prediction] * 3
    )


def common_words(num_words):
    """Return filler words to add to every text so that rare terms would fall outside a fixed-size vocabulary."""
    return " ".join(f"w{i}" for i in range(num_words))


def test_direction_classifier_learns_from_rare_terms(spark, tmp_path):
    dates = {"train": "2023-03-01", "holdout": "2024-01-03"}
    days = [(f"S{i}", split, i % 2) for i in range(8) for split in dates]
    rows = [
        make_article(
            i, f"{common_words(800)} rare{symbol}", dates[split], symbol=symbol
        )
        for i, (symbol, split, _) in enumerate(days)
    ]
    outcomes = [
        (symbol, parse_date(dates[split]), split, float(went_up))
        for symbol, split, went_up in days
    ]
    examples_df = make_df(
        spark,
        "symbol string, trade_date date, split string, next_return double",
        outcomes,
    )
    result = train_direction_classifier(
        build_daily_documents(make_news_df(spark, rows), []), examples_df, str(tmp_path)
    )
    assert result.report["holdout_auc"] == 1
    assert "rares0" in values(spark.read.parquet(str(tmp_path / "model")), "term")


def test_tone_scorer_learns_from_rare_terms(spark, tmp_path):
    rows = [
        make_article(
            10 * year + i,
            f"{common_words(11_000)} rare{i}",
            f"{year}-01-05",
            tone_label=i % 3 - 1,
        )
        for year in (2023, 2024)
        for i in range(6)
    ]
    assert (
        train_tone_scorer(make_articles_df(spark, rows), str(tmp_path)).report[
            "holdout_accuracy"
        ]
        == 1
    )
