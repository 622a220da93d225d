"""Tests that term weights give the same sums whether they are looked up locally in each task or joined."""

import pytest

from marketsignals.operators import skew, term_weights
from marketsignals.operators.terms import build_daily_documents
from marketsignals.settings import TextSettings
from tests.builders import make_article, make_news_df
from tests.support import make_df, values


@pytest.mark.parametrize(
    ("common_terms", "joined_terms"), [(1, ["aa aa", "aa bb", "bb"]), (9, [])]
)
def test_sums_all_terms_and_joins_only_rare_terms(
    spark, monkeypatch, common_terms, joined_terms
):
    recorded_terms = []

    def join_lookup_spy(rows, *args, **kwargs):
        recorded_terms.extend(values(rows.filter("symbol != 'long'"), "term"))
        return skew.join_lookup(rows, *args, **kwargs)

    monkeypatch.setattr(term_weights, "COMMON_TERMS", common_terms)
    monkeypatch.setattr(term_weights, "join_lookup", join_lookup_spy)
    titles = [
        ("A", "aa aa bb"),
        ("B", "aa"),
        ("C", "?"),
        ("long", "aa"),
        ("long", "bb"),
        ("long", "cc"),
    ]
    news = make_news_df(
        spark,
        [
            make_article(article_id, title, symbol=symbol)
            for article_id, (symbol, title) in enumerate(titles)
        ],
    )
    model = make_df(
        spark,
        "term string, weight double",
        [(None, 9.0), ("aa", 0.1), ("bb", 0.2), ("bb cc", -1.0000004)],
    )
    weight_sums = term_weights.sum_term_weights(
        build_daily_documents(news, [], TextSettings(max_bytes=90)), model
    )
    expected = [("A", 4, 0.3), ("B", 1, 0.1), ("C", 0, 0), ("long", 5, -0.7)]
    assert values(weight_sums, "symbol", "terms", "weight") == expected
    assert recorded_terms == joined_terms
