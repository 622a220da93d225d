import re

import pytest

from marketsignals.plans import study, text
from tests.support import data_dir, plan_text


def test_term_contributions_sum_to_latent_feature_holdout_contribution(spark):
    effects, coefficients, features, splits, vocabulary = (
        query(spark, data_dir("sf0.001")).toArrow().to_pandas()
        for query in (
            study.term_price_effects,
            study.fit_linear_models,
            text.bars_with_text_features,
            study.model_row_splits,
            text.top_vocabulary,
        )
    )
    slopes = coefficients.query("model == 'tfidf_ema'").pivot(
        index="symbol", columns="term", values="coefficient"
    )
    holdout = features.merge(
        splits.query("feature_set == 'ema' and split == 'holdout'")
    ).set_index("symbol")
    expected = (
        holdout.filter(like="tfidf_feature").groupby("symbol").mean() * slopes
    ).sum(axis=1)
    actual = effects.groupby("symbol").holdout_contribution.sum()
    assert actual.to_dict() == pytest.approx(expected[actual.index].to_dict())
    assert len(effects) == vocabulary.symbol.isin(slopes.index).sum() > 0


def test_weights_are_filtered_to_holdout_period_before_shuffle(spark, no_broadcasts):
    plan = plan_text(study.term_price_effects(spark, data_dir("sf0.001")))
    assert re.search(
        r"\) Filter\nInput .*weight#.*\nCondition : .*news_date#\d+ >= 2024-01-01", plan
    )
