import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from marketsignals.llm.language_id import (
    LanguageSettings,
    count_ngrams,
    fit_language_model,
    fit_temperature,
    fit_ftrl,
    identify_languages,
    filter_by_language,
)
from tests.llm.corpora import (
    SYLLABLES,
    collect_by_id,
    make_documents_df,
    edge_case_rows,
    random_text,
)
from tests.support import values


def make_labelled_rows(seed, num_rows):
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), [20, 3, 1], k=num_rows)
    return [
        (doc_id, random_text(rng, rng.randint(5, 60), language), language)
        for doc_id, language in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *make_labelled_rows(1, 900),
        *edge_case_rows(),
        (9100, "123", "zz"),
        (9101, None, "zz"),
    ]
    return fit_language_model(
        make_documents_df(spark, rows), LanguageSettings(max_examples=200)
    )


def test_identifies_language_of_held_out_texts(spark, model):
    predictions = collect_by_id(
        identify_languages(make_documents_df(spark, make_labelled_rows(2, 300)), model),
        "lang_pred",
        "score",
    )
    assert model.languages == ["aa", "bb", "cc"]
    assert [predictions[doc_id][0] for doc_id in range(300)] == [
        language for *_, language in make_labelled_rows(2, 300)
    ]
    assert 0.9 < np.mean([score for _, score in predictions.values()]) < 1


def test_handles_edge_case_rows_and_reads_past_start_of_long_text(spark, model):
    rng = random.Random(3)
    rows = [
        *edge_case_rows(),
        (1, f"{random_text(rng, 300)} {random_text(rng, 30_000, 'cc')}", "aa"),
    ]
    result_df = identify_languages(make_documents_df(spark, rows), model)
    predictions = collect_by_id(result_df, "lang_pred", "score")
    assert result_df.count() == len(rows)
    assert [predictions[doc_id] for doc_id in range(9000, 9004)] == [("und", 0)] * 4
    assert (predictions[1][0], predictions[9005][0], predictions[None][0]) == (
        "cc",
        "aa",
        "aa",
    )
    assert all(0 <= score <= 1 for _, score in predictions.values())


def test_filter_keeps_requested_languages_and_preserves_schema(spark, model):
    docs_df = make_documents_df(
        spark, [*make_labelled_rows(4, 60), *edge_case_rows()[:4]]
    )
    assert filter_by_language(docs_df, model).dtypes == docs_df.dtypes
    assert values(filter_by_language(docs_df, model), "doc_id") == list(range(60))
    assert set(
        values(filter_by_language(docs_df, model, languages=["bb"]), "lang")
    ) == {"bb"}


def test_model_without_labels_predicts_undetermined_and_drops_only_non_alphabetic_texts(
    spark,
):
    docs_df = make_documents_df(spark, [(1, "text"), (2, "123")])
    unfitted_model = fit_language_model(docs_df)
    assert values(identify_languages(docs_df, unfitted_model), "lang_pred") == [
        "und",
        "und",
    ]
    assert values(filter_by_language(docs_df, unfitted_model), "doc_id") == [1]


def test_ngrams_are_counted_within_each_text():
    ngram_counts = count_ngrams(
        pa.array(["Abab, ÄB!", "", "ba"]), LanguageSettings()
    ).each()
    for (_, counts), text in zip(ngram_counts, [" abab äb ", " ", " ba "], strict=True):
        expected = Counter(
            text[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(text) - n + 1)
        )
        assert sorted(counts) == sorted(expected.values())


def test_l1_penalty_zeroes_uninformative_features():
    labels = np.arange(200) % 2
    examples = [
        (np.array([label, 2 + i]), np.array([1, 0.1], np.float32))
        for i, label in enumerate(labels)
    ]
    weights = fit_ftrl(examples, labels, 2, LanguageSettings(hash_bits=8, l1=0.2))
    assert np.flatnonzero(weights.any(axis=1)).tolist() == [0, 1]
    assert weights[:2].argmax(axis=1).tolist() == [0, 1]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)
