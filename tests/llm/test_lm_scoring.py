import math
import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import expr

from marketsignals.llm import gru
from marketsignals.llm.lm_scoring import (
    RecurrentSettings,
    fit_and_score,
    fit_recurrent_model,
    score_documents,
)
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    edge_case_rows,
    random_text,
)
from tests.support import assert_same_rows, values

SHAPE = gru.NetworkShape(units=5, classes=3, class_size=4, end=0)


@pytest.fixture
def network():
    """Return a network with random double-precision weights."""
    return gru.Network(
        SHAPE,
        np.random.default_rng(1).normal(
            scale=0.7, size=len(gru.Network(SHAPE).parameters)
        ),
    )


def reference_gru_step(network, state, symbol):
    """Compute one GRU step naively and return the new hidden state and the full softmax distribution."""
    input_gates = np.split(network.from_input @ network.embedding[symbol], 3)
    hidden_gates = np.split(network.from_state @ state, 3)
    update, reset = (
        1 / (1 + np.exp(-2 * (input_gates[gate] + hidden_gates[gate])))
        for gate in (0, 1)
    )
    state = (1 - update) * state + update * np.tanh(
        input_gates[2] + reset * hidden_gates[2]
    )
    class_scores, member_scores = (
        np.exp(layer @ np.append(state, 1))
        for layer in (network.to_class, network.to_member)
    )
    return (
        state,
        (
            class_scores[:, None]
            / class_scores.sum()
            * member_scores
            / member_scores.sum(axis=1, keepdims=True)
        ).ravel(),
    )


def test_windowed_batch_scoring_matches_full_sequence_log_likelihood(
    network, monkeypatch
):
    monkeypatch.setattr(gru, "_MAX_SCORING_LANES", 3)
    monkeypatch.setattr(gru, "_MAX_SCORING_STEPS", 7)
    rng = np.random.default_rng(2)
    sequences = [
        [*rng.integers(1, 12, length), 0] for length in (0, 100, 3, 6, 0, 13, 40)
    ]
    expected = np.zeros(len(sequences))
    for i, sequence in enumerate(sequences):
        state = np.zeros(SHAPE.units)
        for prev_symbol, symbol in zip([0, *sequence], sequence, strict=False):
            state, probabilities = reference_gru_step(network, state, prev_symbol)
            expected[i] += math.log(probabilities[symbol])
    actual = network.log_likelihoods(
        np.concatenate(sequences), np.array(list(map(len, sequences)))
    )
    np.testing.assert_allclose(actual, expected)


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(3)
    window = (
        rng.integers(0, 12, (6, 4)),
        rng.integers(0, 12, (6, 4)),
        rng.normal(size=(5, 4)),
    )

    def compute_loss(delta):
        return gru.Network(SHAPE, network.parameters + delta).differentiate(*window)[0]

    expected = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(network.parameters))
    ]
    np.testing.assert_allclose(network.differentiate(*window)[1], expected, atol=1e-6)


def tokens(text):
    return [
        *re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode()),
        None,
    ]


@pytest.fixture(scope="module")
def training():
    rng = random.Random(4)
    rows = [
        (doc_id, random_text(rng, 100, rng.choice(["aa", "bb", "cc"])))
        for doc_id in range(1000)
    ]
    return [*rows, *edge_case_rows()[:5], *edge_case_rows()[6:]]


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_recurrent_model(
        make_documents_df(spark, training, 1), RecurrentSettings(carried_words=50)
    )


def test_counts_and_base_scores_are_exact_on_edge_case_rows(spark, training, model):
    counts = Counter(token for _, text in training for token in tokens(text))
    rows = [*edge_case_rows()[:-2], (9021, "unseen KALO")]
    expected = [
        (
            len(doc_tokens := tokens(text)),
            sum(token in counts for token in doc_tokens),
            counts.total(),
            sum(
                math.log10(
                    (counts[token] + 1) / (sum(counts.values()) + len(counts) + 1)
                )
                for token in doc_tokens
            ),
        )
        for _, text in rows
    ]
    scored_df = score_documents(make_documents_df(spark, rows), model)
    actual = values(
        scored_df, "doc_id", "n_tokens", "n_known", "train_tokens", "base_score"
    )
    assert [row[1:] for row in actual] == list(map(pytest.approx, expected))
    assert all(-math.inf < score < 0 for score in values(scored_df, "score"))
    full_vocab_model = replace(model, settings=RecurrentSettings())
    assert_same_rows(
        score_documents(make_documents_df(spark, rows), full_vocab_model), scored_df
    )


def test_model_beats_unigram_baseline_on_held_out_but_not_shuffled_texts(spark, model):
    rng = random.Random(9)
    held_out_texts = [
        random_text(rng, 300, language) for language in ("aa", "bb", "cc")
    ]
    shuffled_text = " ".join(rng.sample(" ".join(held_out_texts).split(), 300))
    scores = collect_by_id(
        score_documents(
            make_documents_df(spark, enumerate([*held_out_texts, shuffled_text])), model
        ),
        "score",
        "base_score",
    )
    gains = [
        (score - base_score) / 301 for _, (score, base_score) in sorted(scores.items())
    ]
    assert min(gains[:3]) > 0.3
    assert gains[3] < 0


def test_word_probabilities_sum_to_one_per_symbol(model):
    vocabulary = model.vocabulary
    alphabet = model.vocabulary.alphabet
    counts = model.vocabulary.counts.toArrow()
    symbols = alphabet.symbols(counts["word"].combine_chunks())
    smoothed_counts = np.bincount(
        symbols, np.asarray(counts["count"]) + 1, len(vocabulary.parts)
    )
    smoothed_counts[alphabet.numbers[1 : 1 + alphabet.shared]] += 1
    smoothed_counts[alphabet.end] = vocabulary.n_texts + 1
    np.testing.assert_allclose(smoothed_counts, vocabulary.parts, atol=1e-5)


def test_held_out_texts_do_not_leak_into_model(spark, training, model):
    rows = [*training, (-1, "held out " * 5000)]
    is_training = expr("doc_id IS DISTINCT FROM -1")
    scored_df = fit_and_score(
        make_documents_df(spark, rows, 1), is_training, model.settings
    )
    assert_same_rows(
        scored_df.filter(is_training),
        score_documents(make_documents_df(spark, training), model),
        rtol=1e-5,
    )
