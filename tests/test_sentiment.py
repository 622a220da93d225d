import math

import pytest

from marketsignals.operators import sentiment as scoring
from marketsignals.operators import skew
from marketsignals.operators.articles import select_dated_articles
from marketsignals.operators.bars import select_bars_with_close
from marketsignals.operators.news_joins import (
    join_daily_news,
    daily_news_features,
    roll_news_forward,
)
from marketsignals.operators.sentiment import score_articles
from marketsignals.operators.sentiment_rules import (
    compound_scorer,
    full_compound_scorer,
    polarity_scorer,
)
from marketsignals.plans import inputs, sentiment, study
from marketsignals.sources.tables import SCHEMAS
from tests.builders import (
    POLARITIES,
    VALENCES,
    make_article,
    make_articles_df,
    make_bar,
    make_news_df,
)
from tests.support import assert_same_rows, make_df, plan_text, shuffled_columns, values


def score_texts(spark, scorer, texts):
    scored_df = score_articles(make_articles_df(spark, texts), [scorer])
    return dict(
        zip(
            texts,
            (score for _, score in values(scored_df, "article_id", scorer.name)),
            strict=True,
        )
    )


def normalize_valence_sums(valence_sums):
    return {
        text: round(total / math.sqrt(total * total + 15), 4)
        for text, total in valence_sums.items()
    }


COMPOUND_SUMS = {
    "good": 2,
    "plain car!!": 0,
    "...": 0,
    "(very) good.": 2.293,
    "very big red good": 2 + 0.9 * 0.293,
    "very a b 🚀 c good": 2.293,
    "barely\xa0bad": -(2 - 0.293),
    "not good": -1.48,
    "not never good": 2 * 0.74**2,
    "not one two three good": 2,
    "good, BUT bad but good": 1 - 3 + 3,
    "GOOD car": 2.733,
    "GOOD CAR": 2,
    "good!!!!!!": 2 + 4 * 0.292,
    "bad?": -2,
    "bad???": -2.54,
    "bad????": -2.96,
    "good bad!!": 0,
    "good-bad": 0,
}


def test_polarity_rules(spark):
    expected = {
        "GOOD": 0.6,
        "very good": 0.9,
        "quite good": 0.6,
        "not, good": -0.3,
        "not very good": -0.45,
        "not a good": 0.6,
        "good!": 0.75,
        "very good !": 1.0,
        "not very good!": -0.5625,
        "good plain": 0.3,
        "very": 0.0,
        "good's": 0.0,
        "...": 0.0,
    }
    scorer = polarity_scorer(make_df(spark, "polarity_lexicon", POLARITIES))
    assert score_texts(spark, scorer, expected) == pytest.approx(expected)


@pytest.mark.parametrize("make_scorer", [compound_scorer, full_compound_scorer])
def test_compound_rules(spark, make_scorer):
    scorer = make_scorer(make_df(spark, "valence_lexicon", VALENCES))
    assert score_texts(spark, scorer, COMPOUND_SUMS) == normalize_valence_sums(
        COMPOUND_SUMS
    )


def test_full_compound_scorer_handles_special_cases(spark):
    extra_valences = [
        (":)", 1.5),
        (":-d", 2.5),
        ("kind", 2.4),
        ("death", -2.9),
        ("bomb", -2.2),
    ]
    lexicon_df = make_df(
        spark,
        "valence_lexicon",
        [
            *VALENCES,
            *((token, valence, None, False) for token, valence in extra_valences),
        ],
    )
    valence_sums = {
        "sales :)": 1.5,
        "sales :-d": 2.5,
        "sales:)": 0,
        "VERY good": 2 + 0.293 + 0.733,
        "kind staff": 2.4,
        "kind of good": 2 - 0.293,
        "least good": -1.48,
        "at least good": 2,
        "doesn’t look good": -1.48,
        "never so good": 3,
        "never been this good": 2.5,
        "a kiss of death": -1.5,
        "it is the bomb": 3,
        "a bomb": -2.2,
    }
    assert score_texts(
        spark, full_compound_scorer(lexicon_df), valence_sums
    ) == normalize_valence_sums(valence_sums)


def test_full_rules_match_basic_rules_on_articles_without_special_cases(spark, tables):
    special_case_pattern = (
        r"(?i:n['’]t|least|never|kind of|sort of|just enough|the bomb)|\p{Lu}{4}"
    )
    articles_df = inputs.load_articles(spark, tables)
    articles_df = articles_df.filter(
        ~articles_df.text_for_nlp.rlike(special_case_pattern)
    )
    basic_scores, full_scores = (
        query(spark, tables).join(articles_df, "article_id", "left_semi").toArrow()
        for query in (sentiment.article_compound, sentiment.article_compound_full_rules)
    )
    assert basic_scores.num_rows > 1_000
    assert_same_rows(full_scores, basic_scores)


@pytest.mark.parametrize(
    "max_broadcast_bytes", [skew.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "salted"]
)
def test_scoring_deduplicates_articles_and_does_not_truncate_long_text(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    scorers = [
        polarity_scorer(make_df(spark, "polarity_lexicon", POLARITIES)),
        compound_scorer(make_df(spark, "valence_lexicon", VALENCES)),
    ]
    rows = [
        *[make_article(1, "very good, bad!")] * 700,
        make_article(2, "word " * 20_000, summary="good"),
        make_article(3, " "),
    ]
    scored_df = score_articles(
        make_articles_df(spark, [*rows, make_article(4, "good", time=None)]), scorers
    )
    assert values(
        scored_df,
        "article_id",
        "polarity_hits",
        "polarity",
        "compound_hits",
        "compound",
    ) == [
        (1, 2, pytest.approx(0.075), 2, 0.0789),
        (2, 1, 0.6, 1, 0.4588),
    ]


@pytest.fixture(scope="module")
def week(spark):
    """Return bars (Friday, Monday to Wednesday) and news (Friday, Sunday, Monday, Wednesday, the next Saturday)."""
    counts_by_day = {6: 2, 8: 5, 9: 1, 11: 3, 14: 1}
    articles = [
        make_article(100 * day + i, "good", f"2023-01-{day:02} 23:59:59")
        for day in counts_by_day
        for i in range(counts_by_day[day])
    ]
    bars_df = select_bars_with_close(
        make_df(
            spark,
            "price_bars",
            [make_bar(f"2023-01-{day:02}", 1.0) for day in (6, 9, 10, 11)],
        )
    )
    return bars_df, make_news_df(spark, articles)


def test_weekend_news_appears_only_in_lag_features(week):
    bars_df, news_df = week
    joined_df = join_daily_news(bars_df, daily_news_features(news_df))
    joined_rows = values(
        joined_df, "trade_date", "article_count", "article_count_lag_1"
    )
    assert [row[1:] for row in joined_rows] == [(2, 0), (1, 5), (0, 0), (3, 1)]


def test_weekend_news_can_be_rolled_to_monday(spark, week):
    bars_df, news_df = week
    scorer = compound_scorer(make_df(spark, "valence_lexicon", VALENCES))
    rolled_df = roll_news_forward(
        bars_df, score_articles(select_dated_articles(news_df), [scorer])
    )
    assert [
        row[1:]
        for row in values(
            rolled_df, "trade_date", "article_count", "rolled_articles", "compound_max"
        )
    ] == [
        (2, 0, 0.4588),
        (6, 5, 0.4588),
        (0, 0, 0.0),
        (3, 0, 0.4588),
    ]


@pytest.mark.parametrize("name", ["mood", "tfidf"])
def test_unknown_scorer_raises_value_error(spark, tables, name):
    with pytest.raises(ValueError, match="unknown scorers"):
        study.sentiment_model_metrics(spark, tables, scorers=[name])


def test_in_memory_lexicon_is_broadcast(spark):
    scorer = compound_scorer(
        spark.createDataFrame(VALENCES, SCHEMAS["valence_lexicon"])
    )
    scored_df = score_articles(make_articles_df(spark, ["very good"]), [scorer])
    assert "SortMergeJoin" not in plan_text(scored_df)
    assert not {"tokens", "word"} & shuffled_columns(scored_df)


def test_non_broadcast_lexicon_join_does_not_shuffle_token_arrays(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(scoring, "materialize", lambda df, label: df)
    scorer = compound_scorer(
        spark.createDataFrame(VALENCES, SCHEMAS["valence_lexicon"])
    )
    shuffled = shuffled_columns(
        score_articles(make_articles_df(spark, ["very good"]), [scorer])
    )
    assert "word" in shuffled
    assert "tokens" not in shuffled
