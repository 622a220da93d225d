import random
from collections import Counter

import pyarrow as pa
import pytest

from marketsignals.operators import latent, term_batches, terms, tfidf
from marketsignals.settings import TextSettings
from tests.builders import make_article, make_news_df
from tests.support import assert_same_rows, values

STOP_WORDS = ["of", "the"]


@pytest.fixture(scope="module")
def messy_rows():
    """Return articles with tied timestamps, duplicates, texts with no valid tokens and heavy skew toward one day."""
    rng = random.Random(11)
    words = ["aa", "ab", "abc", "zz", "éa", "ｚｚ", "𐐨𐐨", "of", "the", "x"]
    timestamps = ["2023-03-01"] * 6 + [
        "2023-03-01 08:00:00",
        "2023-03-02",
        "2023-03-03",
    ]
    texts = (" ".join(rng.choices(words, k=rng.randint(1, 4))) for _ in range(200))
    rows = [
        make_article(
            article_id, text, rng.choice(timestamps), symbol=rng.choice("AAAB")
        )
        for article_id, text in enumerate(texts)
    ]
    rows += [
        *rows[:30],
        *[rows[0]] * 50,
        make_article(200, "of the", symbol="C"),
        make_article(201, "x", "2023-04-01"),
    ]
    rng.shuffle(rows)
    return rows


def test_bigrams_span_stop_words_and_punctuation(spark):
    texts = {"A": "Battery of the plant", "B": "A Café_1, x2!", "C": "of the", "D": "?"}
    news = make_news_df(
        spark,
        [
            make_article(n, text, symbol=symbol)
            for n, (symbol, text) in enumerate(texts.items())
        ],
    )
    counts = terms.term_counts(
        terms.build_daily_documents(news, [*STOP_WORDS, "it's", "back\\slash"])
    )
    assert values(counts, "term") == [
        "battery",
        "battery plant",
        "café_1",
        "café_1 x2",
        "plant",
        "x2",
    ]


def test_large_batches_are_sliced_at_row_boundaries():
    texts = ["word " * 2_000_000, "", *["word " * 300_000] * 9]
    slices = list(term_batches.slice_text_batches([pa.record_batch({"text": texts})]))
    assert len(slices) > 2
    assert [text for batch in slices for text in batch["text"].to_pylist()] == texts


@pytest.mark.parametrize(
    ("max_bytes", "ngrams"),
    [(100_000, (1, 2)), (280, (1, 2)), (1, (1, 2)), (1, (2, 4)), (280, (1, 1))],
)
def test_term_counts_are_independent_of_chunk_boundaries(
    spark, messy_rows, max_bytes, ngrams
):
    documents = {}
    deduplicated = {(row["published_at"], row["article_id"]): row for row in messy_rows}
    for _, row in sorted(deduplicated.items()):
        tokens = [
            token
            for token in row["title"].split()
            if len(token) > 1 and token not in STOP_WORDS
        ]
        documents.setdefault((row["symbol"], row["published_at"].date()), []).extend(
            tokens
        )
    expected = [
        (*document_key, term, count)
        for document_key, tokens in documents.items()
        for length in range(ngrams[0], ngrams[1] + 1)
        for term, count in Counter(
            " ".join(tokens[n : n + length]) for n in range(len(tokens) - length + 1)
        ).items()
    ]
    settings = TextSettings(ngrams, max_bytes=max_bytes)
    counts = terms.term_counts(
        terms.build_daily_documents(
            make_news_df(spark, messy_rows), STOP_WORDS, settings
        )
    )
    assert values(counts, "symbol", "news_date", "term", "term_count") == sorted(
        expected
    )


@pytest.mark.parametrize(
    ("describe", "max_bytes"),
    [
        (tfidf.top_vocabulary, 5_000),
        (tfidf.tfidf, 5_000),
        (latent.daily_text_features, 1),
    ],
)
def test_distributed_and_single_task_matrices_match(
    spark, messy_rows, describe, max_bytes
):
    news = make_news_df(spark, messy_rows)
    single_task, distributed = (
        describe(
            tfidf.SymbolMatrices(
                news, STOP_WORDS, TextSettings(max_terms=20, max_bytes=limit)
            )
        )
        for limit in (100_000, max_bytes)
    )
    assert_same_rows(distributed, single_task)


def test_day_without_terms_counts_as_document(spark):
    texts = ["Battery of the plant", "battery recall", "of the"]
    news = make_news_df(
        spark,
        [make_article(n, text, f"2023-03-0{n + 1}") for n, text in enumerate(texts)],
    )
    weights = tfidf.tfidf(tfidf.SymbolMatrices(news, STOP_WORDS)).filter(
        "news_date = '2023-03-01'"
    )
    expected = {"battery": 0.473630, "plant": 0.622766, "battery plant": 0.622766}
    assert dict(values(weights, "term", "weight")) == pytest.approx(expected, abs=1e-6)


def test_long_articles_are_chunked_by_byte_size_without_losing_terms(
    spark, monkeypatch
):
    news = make_news_df(
        spark, [make_article(n, "aa bb " * 5_000, summary=f"end{n}") for n in range(6)]
    )
    recorded_chunks = []
    original_term_counts = terms.term_counts
    monkeypatch.setattr(
        terms,
        "term_counts",
        lambda chunks: recorded_chunks.append(chunks.rows)
        or original_term_counts(chunks),
    )
    counts = original_term_counts(
        terms.build_daily_documents(news, [], TextSettings(max_bytes=40_000))
    )
    assert (
        max(len(text) for text in values(recorded_chunks[0], "text")) < 40_000 + 30_010
    )
    assert_same_rows(
        counts, original_term_counts(terms.build_daily_documents(news, []))
    )
    assert {("aa", 30_000), ("end4 aa", 1), ("bb end5", 1)} <= set(
        values(counts, "term", "term_count")
    )
