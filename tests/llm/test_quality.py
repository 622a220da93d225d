import random

import numpy as np
import pyarrow as pa
import pytest

from marketsignals.llm.labellers import ABSTAIN, BAD, GOOD, measure_signals
from marketsignals.llm.quality import (
    QualitySettings,
    fit_label_model,
    fit_quality_model,
    score_quality,
)
from marketsignals.llm.texts import split_words
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    edge_case_rows,
    random_text,
    words,
)


def make_corpus(seed, count):
    """Generate (doc_id, text) rows of prose, where every fifth row is one of four kinds of synthetic junk."""
    rng = random.Random(seed)
    corruptions = [
        " | ".join,
        "$$$ ".join,
        lambda tokens: "!! ".join(tokens).upper(),
        lambda tokens: f"{tokens[0]} " * len(tokens),
    ]
    sizes = [rng.randint(40, 300) for _ in range(count)]
    return [
        (
            n,
            (
                random_text(rng, size)
                if n % 5
                else rng.choice(corruptions)(words(rng, size))
            ),
        )
        for n, size in enumerate(sizes)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(
        make_documents_df(spark, [*make_corpus(1, 500), *edge_case_rows()]),
        QualitySettings(max_examples=300),
    )


def test_label_model_recovers_labeller_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.55])
    is_good = rng.random(40_000) < 0.7
    votes = np.where(
        is_good[:, None] == (rng.random((40_000, 5)) < accuracies), GOOD, BAD
    )
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    label_model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    np.testing.assert_allclose(label_model.accuracies, accuracies, atol=0.02)
    assert label_model.shares[1] == pytest.approx(0.7, abs=0.02)
    assert np.mean((label_model.posterior(votes) > 0.5) == is_good) > np.mean(
        (votes.mean(axis=1) >= ABSTAIN) == is_good
    )


def test_signals_are_computed_per_document():
    signals = measure_signals(
        split_words(pa.array(["GO GO GO now!! 42", "", "42 Fine words."]))
    )
    assert signals["repeat"].tolist() == [0.4, 0, 0]
    assert signals["shouted"].tolist() == [0.6, 0, 0]
    assert signals["top_word"].tolist() == [0.6, 0, 1 / 3]
    assert signals["plain"].tolist() == [0, 0, 2 / 3]


def test_separates_junk_from_prose_on_held_out_data(spark, model):
    kept_by_id = collect_by_id(
        score_quality(make_documents_df(spark, make_corpus(2, 200)), model), "kept"
    )
    assert kept_by_id == {doc_id: doc_id % 5 > 0 for doc_id in range(200)}


def test_scores_edge_case_rows(spark, model):
    scored_df = score_quality(make_documents_df(spark, edge_case_rows()), model)
    scores = collect_by_id(scored_df, "score")
    assert scored_df.count() == len(edge_case_rows())
    assert [scores[doc_id] for doc_id in (9000, 9001, 9002)] == [0, 0, 0]
    assert scores[9005] > 0.5
    assert all(0 <= score <= 1 for score in scores.values())
