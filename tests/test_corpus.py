import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from marketsignals.jobs.corpus import CorpusStore, quarantine_feed_rows
from marketsignals.operators import corpus
from marketsignals.operators.feeds import union_feeds
from marketsignals.operators.story_groups import assign_story_groups
from tests.builders import KEYWORDS, api_row, web_row
from tests.support import assert_same_rows, make_df, values


def make_feeds_df(spark, api=(), web=()):
    return union_feeds(make_df(spark, "api_feed", api), make_df(spark, "web_feed", web))


@pytest.fixture(scope="module")
def keywords(spark):
    return make_df(
        spark,
        "topic_keywords",
        [*KEYWORDS, ("A", "company", ""), ("A", "rival", "weather")],
    )


@pytest.fixture(scope="module")
def tangled(spark):
    api = [
        api_row(10, "u1", "Acme A", "2023-03-01 10:00:00"),
        api_row(11, " u1\xa0", "Acme B", "2023-03-02"),
        api_row(12, "u2", "Acme B", "2023-03-02"),
        api_row(13, "u5", "Acme C", "2022-12-31"),
        api_row(14, "u6", None),
        api_row(15, "u7", "Acme", "soon"),
        api_row(16, " ", "Acme"),
    ]
    web = [
        web_row(1, "u3", "Acme A", "2023-03-01T05:00:00-0500"),
        web_row(2, "u4", "Acme A", "Mar 1, 2023"),
        web_row(3, "u5", "Acme C", "2023-01-02"),
        web_row(4, "u6", "The weather"),
        web_row(5, "u1", "Acme A", symbol="C"),
    ]
    return make_feeds_df(spark, api, web)


def test_applies_rules_in_order_and_quarantines_dropped_rows(
    spark, tangled, keywords, tmp_path
):
    outcomes_df = quarantine_feed_rows(tangled, keywords, str(tmp_path / "dropped"))
    assert values(
        outcomes_df, "ingest_seq", "outcome", "winner_source", "winner_seq"
    ) == [
        (1, "repeat_title_time", "api", 10),
        (2, "kept", None, None),
        (3, "repeat_url", "api", 13),
        (4, "off_topic", None, None),
        (5, "off_topic", None, None),
        (10, "kept", None, None),
        (11, "repeat_url", "api", 10),
        (12, "kept", None, None),
        (13, "out_of_period", None, None),
        (14, "no_title", None, None),
        (15, "no_time", None, None),
        (16, "no_url", None, None),
    ]
    assert values(corpus.build_corpus(tangled, keywords), "ingest_seq") == [2, 10, 12]
    quarantined_df = spark.read.parquet(str(tmp_path / "dropped"))
    assert values(quarantined_df, "ingest_seq") == [1, 3, 4, 5, 11, 13, 14, 15, 16]
    assert {"title", "url", "outcome"} <= set(quarantined_df.columns)


def test_stage_counts(tangled, keywords):
    counts_df = corpus.count_rows_by_stage(tangled, keywords).filter("symbol = 'A'")
    expected = [(1, 11, 0), (2, 8, 3), (3, 6, 2), (4, 5, 1), (5, 4, 1), (6, 3, 1)]
    assert values(counts_df, "stage_no", "rows_left", "rows_dropped") == expected


def test_keywords_match_literal_substrings_across_title_and_summary(spark, keywords):
    rows = [
        web_row(1, "u1", "A benevolent fund"),
        web_row(2, "u2", "New MODEL ", summary=" year"),
        web_row(3, "u3", "buzz", symbol="B"),
        web_row(4, "u4", "AB.ZZ", symbol="B"),
    ]
    corpus_df = corpus.build_corpus(make_feeds_df(spark, web=rows), keywords)
    assert values(
        corpus_df, "ingest_seq", "is_company_related", "is_leader_related"
    ) == [(1, 0, 1), (2, 1, 0), (4, 1, 0)]


def test_late_arriving_rows_replace_delete_and_restore_records(
    spark, keywords, tmp_path
):
    store = CorpusStore(spark, str(tmp_path))
    batches = [
        make_feeds_df(
            spark,
            web=[
                web_row(1, "u1", "Acme A"),
                web_row(2, "u2", "Acme A"),
                web_row(3, "u3", "Acme C"),
            ],
        ),
        make_feeds_df(spark, api=[api_row(5, "u1", "Acme B")]),
        make_feeds_df(spark, api=[api_row(4, "u1", "Other news")]),
    ]
    snapshots = []
    for batch_no, batch_df in [*enumerate(batches), (1, batches[1])]:
        store.merge(batch_no, batch_df, keywords)
        snapshots.append(values(store.read(), "url", "ingest_seq", "since_batch"))
    assert snapshots == [
        [("u1", 1, 0), ("u3", 3, 0)],
        [("u1", 5, 1), ("u2", 2, 1), ("u3", 3, 0)],
        [("u2", 2, 1), ("u3", 3, 0)],
        [("u2", 2, 1), ("u3", 3, 0)],
    ]
    assert store.links.applied_batches() == ["0", "1", "2"]


def test_incremental_merge_matches_full_rebuild(spark, keywords, tmp_path):
    rng = random.Random(7)
    titles = ["Acme a", "Acme b", "Acme c", "Vole", "none", ""]
    timestamps = ["2023-03-01", "2023-03-02", "2022-01-01", "?"]
    api, web = (
        [
            make_row(
                seq, f"u{rng.randrange(25)}", rng.choice(titles), rng.choice(timestamps)
            )
            for seq in range(-20, 40)
        ]
        for make_row in (api_row, web_row)
    )
    feeds_df = make_feeds_df(spark, api, web)
    store = CorpusStore(spark, str(tmp_path))
    batch_col = pmod(F.hash("source", "ingest_seq"), 4)
    for batch_no in range(4):
        store.merge(batch_no, feeds_df.filter(batch_col == batch_no), keywords)
        merged_df = store.read().drop("since_batch")
        assert_same_rows(
            merged_df,
            corpus.build_corpus(
                feeds_df.filter(batch_col <= batch_no), keywords
            ).select(merged_df.columns),
        )


@pytest.mark.parametrize("max_edges", [1_000, 8])
def test_transitively_linked_rows_form_one_story_group(spark, max_edges):
    linked_rows = [
        web_row(seq, f"u{seq // 2}", f"title {(seq + 1) // 2}") for seq in range(120)
    ]
    isolated_rows = [
        web_row(200, "u0", "title 0", symbol="B"),
        web_row(201, "alone", "title 0", "2023-04-01"),
    ]
    feeds_df = make_feeds_df(
        spark,
        [api_row(999, "u59", "last")],
        [*linked_rows, *isolated_rows, web_row(202, "", "x")],
    )
    groups_df = assign_story_groups(feeds_df, max_edges)
    sizes_df = groups_df.groupBy(
        "first_source", "first_seq", "group_rows", "group_urls"
    ).count()
    assert values(sizes_df, *sizes_df.columns) == [
        ("api", 999, 121, 60, 121),
        ("web", 200, 1, 1, 1),
        ("web", 201, 1, 1, 1),
    ]
