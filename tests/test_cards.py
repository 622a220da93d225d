"""Tests for parsing search result pages. The inline HTML is synthetic and intentionally malformed."""

import html
import re
from itertools import groupby, takewhile
from urllib.parse import urljoin

import pyarrow as pa
import pytest

from marketsignals.operators import cards
from marketsignals.plans import collection
from marketsignals.plans.sql_fragments import parse_utc_timestamp
from tests.builders import card, make_page
from tests.support import assert_same_rows, make_df, moment, run_sql, values


def extract_card_rows(spark, *markup, layout=cards.DEFAULT_LAYOUT):
    cards_df = cards.extract_result_cards(
        make_df(spark, "web_pages", [make_page(1, markup)]), layout
    )
    return [row[1:] for row in values(cards_df, "card_no", *cards.CARD_FIELDS)]


def test_text_is_decoded_and_cleaned(spark):
    markup = """
        <DIV class="wide queryly_item_row"><h3>outside the text block</h3>
          <A HREF=' /a?x=1&amp;y=2&nbsp;'><img src=x><div class="item_text_content">
            <H3> Plant&nbsp;&amp;<br><b>jobs</b><script>hidden()</script><!-- hidden --> </H3><h3>second</h3>
            <h4>caf&eacute; <span class=hit>unclosed</h4><span class="update">New</span>
            <p class="small date">Jan 5, 2023
          </div>after</A><a href="/second"></a></DIV>"""
    expected = (
        "https://news.example/a?x=1&y=2",
        "Plant & jobs",
        "café unclosed",
        "Jan 5, 2023",
    )
    assert extract_card_rows(spark, markup) == [expected]


def test_ignores_scripts_comments_similar_classes_and_cards_outside_results(spark):
    ignored_card = card("/decoy")
    markup = [
        f"<script>'{ignored_card}'</script>",
        f"<!-- {ignored_card} -->",
        '<p class="queryly_item_row_header">',
        card("/real"),
    ]
    assert [
        row[0]
        for row in extract_card_rows(spark, *markup, f"</div><aside>{ignored_card}")
    ] == ["https://news.example/real"]


def test_malformed_markup_does_not_drop_cards(spark):
    expected_titles = {
        "a<![odd]>b": "ab",
        "a<![ >b": "ab",
        f"a&#{'9' * 5_000};b": "a\ufffdb",
    }
    assert [
        row[1]
        for row in extract_card_rows(
            spark, *(card("/a", title) for title in expected_titles)
        )
    ] == list(expected_titles.values())


def test_resolves_urls_and_preserves_case(spark):
    expected_urls = {
        "../Story": "https://news.example/Story",
        "//other.example/A": "https://other.example/A",
        "HTTPS://Other.example/A": "HTTPS://Other.example/A",
        "//[broken": "//[broken",
        " ": None,
        None: None,
    }
    assert [
        row[0] for row in extract_card_rows(spark, *map(card, expected_urls))
    ] == list(expected_urls.values())


def test_unclosed_card_ends_at_parent_closing_tag(spark):
    unclosed_card = '<div class="queryly_item_row"><a href="/outer"></a>'
    assert [
        row[:2]
        for row in extract_card_rows(spark, unclosed_card, card("/inner", "Inner"))
    ] == [
        ("https://news.example/outer", "Inner"),
        ("https://news.example/inner", "Inner"),
    ]


def test_extracts_cards_with_custom_layout(spark):
    layout = cards.CardLayout(
        results="ul",
        card="li",
        text_block="p",
        title="b",
        summary="#s",
        date_text="i.when",
    )
    markup = (
        "<ul><li><p><b>T</b><u id=s>S</u><i>no</i><i class=when>D</i></p></li></ul>"
    )
    assert extract_card_rows(spark, markup, layout=layout) == [(None, "T", "S", "D")]


def test_deduplicates_by_url_before_dropping_invalid_cards(spark):
    pages = [
        make_page(
            1,
            [
                card("/a", title=None),
                card("/b", "B"),
                card("/old", "Old", "2022-12-31"),
                card(None, "No link"),
            ],
        ),
        make_page(2, [card("/a", "A"), card("/c", "B"), card("/d", "b")]),
        make_page(3, []),
        make_page(4, [card("/e", "E")]),
    ]
    cleaned_df = cards.clean_web_cards(make_df(spark, "web_pages", pages))
    assert values(cleaned_df, "url") == [
        "https://news.example/b",
        "https://news.example/d",
    ]


def test_compute_page_stats(spark):
    pages = [
        make_page(0, [card("/z")]),
        make_page(1, [card("/a"), card("/a"), card(None)]),
        make_page(2, [card("/a"), card("/b")]),
        make_page(3, None),
        make_page(4, [card("/c")]),
        make_page(16, [card("/d")]),
        make_page(2, [card("/a")], crawl_id=2),
    ]
    stats_df = cards.compute_page_stats(make_df(spark, "web_pages", pages))
    assert values(stats_df, *stats_df.columns) == [
        (1, 0, False, 1, 0, 0),
        (1, 1, True, 3, 1, 1),
        (1, 2, True, 2, 1, 2),
        (1, 3, True, 0, 0, 2),
        (1, 4, False, 1, 0, 2),
        (1, 16, False, 1, 0, 2),
        (2, 2, False, 1, 0, 0),
    ]


@pytest.fixture(scope="module")
def stored_cards(database):
    """Extract reference cards from the test tables in page order, using regexes specific to their markup."""

    def extract_text(pattern, markup):
        match = re.search(pattern, markup, re.DOTALL | re.IGNORECASE)
        markup = match[1].replace("<br>", " ") if match else ""
        return " ".join(html.unescape(re.sub("<.*?>", "", markup)).split()) or None

    records = []
    for row in run_sql(
        database, "FROM web_pages ORDER BY crawl_id, page_no"
    ).to_pylist():
        markup = re.sub(
            r"<script>.*?</script>|<!--.*?-->|<aside>.*</aside>",
            "",
            row["html"] or "",
            flags=re.DOTALL,
        )
        for card_no, card_html in enumerate(
            re.split(r'<div class="queryly_item_row(?: wide)?">', markup)[1:]
        ):
            href_match = re.search(r"""<a href=(["'])(.*?)\1""", card_html, re.DOTALL)
            href = html.unescape(href_match[2]).strip() if href_match else ""
            text_block = card_html.partition('class="item_text_content"')[2]
            fields = {
                "url": urljoin(row["page_url"], href) if href else None,
                "title": extract_text("<h3>(.*?)</h3>", text_block),
                "summary": extract_text("<h4>(.*?)</h4>", text_block),
                "date_text": extract_text(
                    r'class="(?:small )?date">(.*?)</', text_block
                ),
            }
            card_key = {
                "crawl_id": row["crawl_id"],
                "page_no": row["page_no"],
                "card_no": card_no,
            }
            records.append(card_key | {"symbol": row["symbol"]} | fields)
    return records


def test_extracted_cards_match_regex_reference(spark, tables, stored_cards):
    assert_same_rows(
        collection.extract_result_cards(spark, tables),
        pa.Table.from_pylist(stored_cards),
    )


def test_web_articles_match_sequential_crawl_reference(
    spark, tables, database, stored_cards
):
    reachable_cards = []
    for _, crawl_cards in groupby(stored_cards, key=lambda row: row["crawl_id"]):
        cards_by_page = {
            page_no: list(rows)
            for page_no, rows in groupby(crawl_cards, key=lambda row: row["page_no"])
        }
        reachable_cards += [
            row
            for page_no in takewhile(cards_by_page.__contains__, range(1, 16))
            for row in cards_by_page[page_no]
        ]
    database.register("reached", pa.Table.from_pylist(reachable_cards))
    expected = run_sql(
        database,
        f"SELECT *, {parse_utc_timestamp('date_text')} AS published_at FROM reached",
    ).to_pandas()
    expected = (
        expected.dropna(subset="url")
        .drop_duplicates(["symbol", "url"])
        .dropna(subset=["title", "published_at"])
    )
    expected = expected.drop_duplicates(["symbol", "title", "published_at"])
    expected = expected[
        expected.published_at.between(
            moment("2023-01-01"), moment("2024-02-01"), inclusive="left"
        )
    ]
    articles_df = collection.collect_web_articles(spark, tables)
    assert_same_rows(articles_df, expected[articles_df.columns])
