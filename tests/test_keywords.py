import random

import pytest

from marketsignals.operators.corpus import flag_topics
from marketsignals.operators.keywords import (
    count_co_mentions,
    audit_keywords,
    tag_all_symbols,
    tag_topics,
)
from marketsignals.operators.phrases import MAX_AUTOMATON_PHRASES, find_phrases
from tests.builders import KEYWORDS, make_article, make_articles_df, make_news_df
from tests.support import make_df, shuffled_columns, values


@pytest.mark.parametrize(
    "max_automaton_phrases", [MAX_AUTOMATON_PHRASES, 20], ids=["automaton", "shards"]
)
def test_find_phrases_matches_brute_force_search(spark, max_automaton_phrases):
    rng = random.Random(3)

    def make_random_text(length):
        return "".join(rng.choices("ab. é\n🚀", k=length))

    rows = [
        (
            i,
            make_random_text(rng.randrange(60)),
            rng.choice([None, make_random_text(20)]),
        )
        for i in range(60)
    ]
    rows.append((60, "a" * 40_000 + "the very end of a long text", None))
    phrases = {
        "",
        "the very end of a long text",
        "the very end of another",
        *(make_random_text(n % 5) for n in range(80)),
    }
    phrases |= {text[3:25] for _, text, _ in rows[:10]}
    matches_df = find_phrases(
        make_df(spark, "id int, first string, second string", rows),
        ["first", "second"],
        make_df(spark, "phrase string", [(phrase,) for phrase in [*phrases, *phrases]]),
        max_automaton_phrases,
    )
    expected = [
        (i, p)
        for i, *texts in rows
        for p in phrases
        if p and any(p in (text or "") for text in texts)
    ]
    assert values(matches_df, "id", "phrase") == sorted(expected)


def test_tags_and_co_mentions_deduplicate_articles_and_keywords(spark):
    keyword_rows = [
        ("A", "leader", "Ada Vole"),
        ("A", "leader", "VOLE"),
        ("A", "leader", "vole"),
    ]
    keywords_df = make_df(
        spark,
        "topic_keywords",
        [*keyword_rows, ("B", "company", "volex"), ("C", "company", "zed")],
    )
    co_mention_article = make_article(1, "Ada Volex, Ada Volex")
    news_df = make_articles_df(
        spark,
        [
            co_mention_article,
            co_mention_article,
            make_article(2, "vole"),
            make_article(3, "zed"),
            make_article(4, "nothing"),
        ],
    )
    assert values(
        tag_all_symbols(news_df, keywords_df),
        "article_id",
        "tagged_symbol",
        "keywords_matched",
        "is_own",
    ) == [
        (1, "A", 2, True),
        (1, "B", 1, False),
        (2, "A", 1, True),
        (3, "C", 1, False),
    ]
    assert [
        tuple(row) for row in count_co_mentions(news_df, keywords_df).collect()
    ] == [("A", "B", 1, 2, 1, 0.5)]


def test_audit_distinguishes_whole_word_from_substring_matches(spark):
    substring_article = make_article(1, "A new model year")
    news_df = make_articles_df(
        spark,
        [
            substring_article,
            substring_article,
            make_article(2, "Model Y: benevolent"),
            make_article(3, "b.z"),
        ],
    )
    audit_df = audit_keywords(news_df, make_df(spark, "topic_keywords", KEYWORDS))
    assert values(
        audit_df, "keyword", "articles", "inside_word_only", "only_keyword"
    ) == [
        ("acme", 0, 0, 0),
        ("b.z", 0, 0, 0),
        ("model y", 2, 1, 1),
        ("vole", 1, 1, 0),
    ]


@pytest.mark.parametrize("max_short_list", [100, 2])
def test_topic_tags_are_independent_of_keyword_list_threshold(spark, max_short_list):
    multi_topic_article = make_article(1, "Vole leaves ACME")
    rows = [
        multi_topic_article,
        multi_topic_article,
        make_article(2, "b.z"),
        make_article(3, "Acme and b.z", symbol="B"),
        make_article(4, "Acme", symbol="C"),
    ]
    tagged_df = tag_topics(
        make_articles_df(spark, rows),
        make_df(spark, "topic_keywords", KEYWORDS),
        max_short_list,
    )
    expected = [*[(1, ["company", "leader"])] * 2, (2, []), (3, ["company"]), (4, [])]
    assert values(tagged_df, "article_id", "topics") == expected


def test_whole_word_match_requires_exact_keyword_punctuation(spark):
    texts = ["xb.zy and b z", "(B.Z)", "b.zz b.z", "c++x", "c++"]
    news_df = make_articles_df(
        spark, [make_article(i, text, symbol="B") for i, text in enumerate(texts)]
    )
    audit_df = audit_keywords(
        news_df,
        make_df(
            spark, "topic_keywords", [("B", "company", "b.z"), ("B", "company", "C++")]
        ),
    )
    assert values(audit_df, "keyword", "articles", "inside_word_only") == [
        ("b.z", 3, 1),
        ("c++", 2, 1),
    ]


def test_keyword_join_does_not_shuffle_derived_text_columns(spark, no_broadcasts):
    flagged_df = flag_topics(
        make_news_df(spark, ["Acme", "Vole"]),
        make_df(spark, "topic_keywords", KEYWORDS),
    )
    assert "title" in shuffled_columns(flagged_df)
    assert not {"text_for_nlp", "_text"} & shuffled_columns(flagged_df)
    assert values(flagged_df, "is_company_related", "is_leader_related") == [
        (0, 1),
        (1, 0),
    ]
