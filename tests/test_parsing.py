"""Tests for JSON validation, link resolution and extra timestamp formats. All malformed input is synthetic."""

import pytest

from marketsignals.functions.links import resolve_link
from marketsignals.functions.times import NAMED_FORMATS, parse_timestamp
from marketsignals.operators import cards, search
from marketsignals.plans import corpus
from tests.builders import (
    api_row,
    make_response_body,
    card,
    make_search_doc,
    make_page,
    make_response,
    web_row,
)
from tests.support import make_df, moment, values, write_test_tables

GOOD = make_response_body([make_search_doc("u")])


def test_json_validation_needs_no_session_config_and_rejects_trailing_content(spark):
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    cases = {
        GOOD: ("ok", 1),
        f" \n{GOOD}\n": ("ok", 1),
        GOOD[:-1] + ',"status":"OK","status":"OK"}': ("ok", 1),
        GOOD[:-1] + ',"response":{"docs":[]}}': ("exhausted", 0),
        GOOD + ',"x":1': ("malformed", 0),
        GOOD + ',"complete":true} junk': ("malformed", 0),
        GOOD + ",1": ("malformed", 0),
        GOOD + ',"seal"] junk': ("malformed", 0),
        GOOD + "]": ("malformed", 0),
        GOOD + GOOD: ("malformed", 0),
        GOOD[:-1] + ',"a":1,"a":NaN}': ("malformed", 0),
        "": ("malformed", 0),
    }
    responses_df = make_df(
        spark,
        "api_responses",
        [make_response(i, 0, body) for i, body in enumerate(cases)],
    )
    parsed_rows = values(
        search.parse_responses(responses_df), "response_id", "verdict", "doc_count"
    )
    assert [row[1:] for row in parsed_rows] == list(cases.values())


def test_duplicate_json_key_uses_last_value(spark):
    duplicate_key_body = GOOD.replace(
        '"web_url": "u"', '"web_url": "u", "web_url": "é"'
    )
    parsed_df = search.parse_responses(
        make_df(spark, "api_responses", [make_response(1, 0, duplicate_key_body)])
    )
    assert values(search.flatten_search_json(parsed_df), "web_url") == ["é"]


def test_links_are_decoded_as_html_attributes(spark):
    cases = {
        "/x?id=1&section=biz&region=us&copy=2": "/x?id=1&section=biz&region=us&copy=2",
        "/x?a=1&amp;b=2&#38;c=3&amp;amp;d": "/x?a=1&b=2&c=3&amp;d",
        "/x&copy/&notit;": "/x©/&notit;",
        "r//s?": "/search/r//s?",
        f"/x&#{'0' * 200}65;": "/xA",
    }
    cards_df = cards.extract_result_cards(
        make_df(spark, "web_pages", [make_page(1, list(map(card, cases)))])
    )
    assert [url for _, url in values(cards_df, "card_no", "url")] == [
        f"https://news.example{path}" for path in cases.values()
    ]


@pytest.mark.parametrize(
    ("href", "target"),
    [
        ("g", "http://a/b/c/g"),
        ("./g/.", "http://a/b/c/g/"),
        ("//g", "http://g"),
        ("?y", "http://a/b/c/d;p?y"),
        ("#s", "http://a/b/c/d;p?q#s"),
        ("..", "http://a/b/"),
        ("../../../g", "http://a/g"),
        ("g?y/../x", "http://a/b/c/g?y/../x"),
        ("mailto:desk@news.example", "mailto:desk@news.example"),
        (" ", None),
    ],
)
def test_resolve_link_matches_rfc_3986_examples(href, target):
    assert resolve_link("http://a/b/c/d;p?q", href) == target


def test_extra_timestamp_formats_are_opt_in(spark):
    cases = {
        "1/5/2023 3:04 PM": "2023-01-05 15:04",
        "Jan 5, 2023 12:00 am": "2023-01-05",
        "1/5/2023 13:04 PM": None,
        "2023-01-05T10:00:00.123456789-0500": "2023-01-05 15:00:00.123456",
        "2023-01-05 10:00:00.5": "2023-01-05 10:00:00.500",
        "2023-01-05 10:00:00.1234567890": None,
        "1/5/2023": "2023-01-05",
        "13/5/2023": "2023-05-13",
        "31/2/2023": None,
        "12.03.2023 02:30": "2023-03-12 02:30",
        "20230105 1000+0100": "2023-01-05 09:00",
    }
    formats = [*NAMED_FORMATS, "dd.MM.yyyy HH:mm", "yyyyMMdd HHmmZ"]
    input_df = make_df(spark, "text string", [(text,) for text in cases])
    parsed_df = input_df.withColumns(
        {"plain": parse_timestamp("text"), "further": parse_timestamp("text", formats)}
    )
    assert dict(values(parsed_df, "text", "further")) == {
        text: time and moment(time) for text, time in cases.items()
    }
    assert set(values(parsed_df, "plain")) == {None}


def test_timestamp_audit_counts_formats_and_writes_recovered_and_quarantined_rows(
    spark, tmp_path
):
    times = [
        "2023-03-01",
        " ",
        None,
        "3 hours ago",
        "1/5/2023",
        "1/5/2022",
        "13/5/2023",
    ]
    input_dir = write_test_tables(
        spark,
        tmp_path / "data",
        api_feed=[api_row(0, "u", "t", "2023-03-01 10:00:00.25Z")],
        web_feed=[web_row(i, "u", "t", time) for i, time in enumerate(times)],
    )
    audit_df = corpus.audit_feed_times(spark, input_dir, str(tmp_path / "out"))
    assert values(
        audit_df, "source", "time_form", "feed_rows", "rows_in_period", "first_time"
    ) == [
        ("api", "fractional", 1, 1, moment("2023-03-01 10:00:00.250")),
        ("web", "day_first", 1, 1, moment("2023-05-13")),
        ("web", "missing", 2, 0, None),
        ("web", "month_first", 2, 1, moment("2022-01-05")),
        ("web", "standard", 1, 1, moment("2023-03-01")),
        ("web", "unreadable", 1, 0, None),
    ]
    assert spark.read.parquet(str(tmp_path / "out" / "recovered")).count() == 4
    assert values(
        spark.read.parquet(str(tmp_path / "out" / "quarantine")), "ingest_seq"
    ) == [1, 2, 3]
