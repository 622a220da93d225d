import math
import random
from collections import Counter
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketsignals.llm.url_filter import (
    fit_url_model,
    classify_urls,
    label_by_words,
    page_word_counts,
)
from marketsignals.llm.url_words import segment_name, tokenize_urls
from marketsignals.operators import skew
from tests.llm.corpora import collect_by_id
from tests.support import make_df, values

SHADY = "casino jackpot bonus spins lucky".split()
SOBER = "garden library recipes museum school".split()
RULES_SCHEMA = "host string, path string, verdict string"


def tokenize_url_rows(spark, rows):
    word_counts_df = make_df(
        spark,
        "word string, count long",
        [(word, 50) for word in [*SHADY, *SOBER, "best", "example", None]],
    )
    pages_df = make_df(spark, "page_id long, url string", rows)
    return tokenize_urls(
        pages_df.selectExpr("*", "1 AS host", "2 AS row"), word_counts_df
    )


@settings(deadline=None)
@given(
    st.text("abc", min_size=1, max_size=8),
    st.dictionaries(st.text("abc", max_size=3), st.integers(1, 99)),
)
def test_segment_name_returns_most_probable_segmentation(name, counts):
    def likelihood(segments):
        return math.prod(
            counts.get(word, 10.0 ** -len(word)) / 5000 for word in segments
        )

    candidate_splits = (
        [n + 1 for n, is_boundary in enumerate(mask) if is_boundary]
        for mask in product([0, 1], repeat=len(name) - 1)
    )
    max_likelihood = max(
        likelihood(name[a:b] for a, b in pairwise([0, *offsets, len(name)]))
        for offsets in candidate_splits
    )
    actual = segment_name(name, counts, 5000)
    assert "".join(actual) == name
    assert math.isclose(likelihood(actual), max_likelihood)


def test_applies_longest_matching_rule_and_classifies_edge_case_urls(spark):
    cases = {
        "HTTP://WWW.Example.ORG/en/12?x=/#y": (
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "https://notexample.org/en/1": ("notexample.org", "/en/1", "org/", "allow"),
        "https://example.org?to=http://a.org/": ("example.org", "", None, "allow"),
        "https://É.tie/x": ("É.tie", "/x", "tie/x", "block"),
        "https://example.org:80/en/1": ("example.org:80", "/en/1", None, "allow"),
        "x://"
        + "a." * 3000
        + "org/%zz"
        + "b" * 9000: ("a." * 3000 + "org", "/%zz" + "b" * 9000, "org/", "allow"),
        "example.org/en/1": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = [
        ("org", "/", "allow"),
        ("example.org", "/en/1", "block"),
        ("tie", "/x", "allow"),
        ("tie", "/x", "block"),
    ]
    urls_df = tokenize_url_rows(spark, [*enumerate(cases), (None, ""), (None, "")])
    classified_df = classify_urls(
        urls_df,
        fit_url_model(label_by_words(urls_df)),
        make_df(spark, RULES_SCHEMA, [*rules, (None, None, None)]),
    )
    assert classified_df.count() == len(cases) + 2
    assert collect_by_id(classified_df, "host", "path", "rule", "verdict") == dict(
        enumerate(cases.values())
    ) | {None: cases[None]}


def test_classifies_unseen_hosts_by_tokens(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(6)
    hosts = [
        "".join(rng.sample([SOBER, SHADY][n % 3 == 0], 2 + (n >= 90)))
        for n in range(120)
    ]
    urls_df = tokenize_url_rows(
        spark,
        [(n, f"https://best{host}.example/%67arden") for n, host in enumerate(hosts)],
    )
    model = fit_url_model(
        urls_df.selectExpr(
            "tokens", "IF(page_id < 90, page_id % 3 = 0, NULL) AS blocked"
        )
    )
    results = collect_by_id(
        classify_urls(urls_df, model, make_df(spark, RULES_SCHEMA, [])),
        "verdict",
        "block_score",
        "tokens",
    )
    assert [results[n][0] for n in range(90, 120)] == ["block", "allow", "allow"] * 10

    tokens = results[90][2]
    assert (tokens[0], *tokens[4:]) == ("host:best", "host:example", "path:garden")
    counts_by_class = [
        Counter(t for n in range(90) if (n % 3 == 0) == label for t in results[n][2])
        for label in (False, True)
    ]
    total = sum(counts.total() for counts in counts_by_class)
    allow_weight, block_weight = (
        prior
        * math.prod(
            (counts[token] + counts.total() / total) / counts.total()
            for token in tokens
        )
        for prior, counts in zip((61, 31), counts_by_class, strict=True)
    )
    assert 1 - results[90][1] == pytest.approx(
        allow_weight / (allow_weight + block_weight)
    )


def test_page_word_counts_exclude_markup(spark):
    pages_df = make_df(
        spark,
        "html string",
        [('<p class="x">Tea &amp; TEA<script>var y = "</p>"</script>',), (None,)],
    )
    assert values(page_word_counts(pages_df, ["casino"]), "word", "count") == [
        ("casino", 1),
        ("tea", 2),
    ]
