"""Builders for test input rows. All companies, people, URLs and texts here and in the tests are fictional."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from marketsignals.operators.articles import select_dated_articles
from tests.support import parse_date, make_df, moment

VALENCES = [
    ("good", 2.0, None, False),
    ("bad", -2.0, None, False),
    ("plain", 0.0, None, False),
    ("very", None, 0.293, False),
    ("barely", None, -0.293, False),
    ("not", None, None, True),
    ("never", None, None, True),
]
POLARITIES = [
    ("good", 0.6, 1.0, False, False),
    ("bad", -0.6, 1.0, False, False),
    ("plain", 0.0, 1.0, False, False),
    ("very", 0.2, 1.5, True, False),
    ("quite", None, None, True, False),
    ("not", None, 1.0, False, True),
]
KEYWORDS = [
    ("A", "company", "Acme"),
    ("A", "company", "model y"),
    ("A", "leader", "vole"),
    ("B", "company", "b.z"),
]


def make_search_doc(
    url: str | None,
    headline: str | None = "Acme news",
    time: str = "2023-01-05T10:00:00Z",
    **fields,
) -> dict:
    return {"headline": {"main": headline}, "web_url": url, "pub_date": time, **fields}


def make_response_body(docs, **response_fields) -> str:
    return json.dumps({"response": {"docs": docs, **response_fields}})


def make_response(
    response_id: int,
    page_no: int,
    body: str | None,
    status: int = 200,
    query_id: int = 1,
) -> tuple:
    return (
        response_id,
        query_id,
        parse_date("2023-01-01"),
        page_no,
        status,
        moment("2023-02-01"),
        body,
    )


def card(
    href: str | None, title: str | None = "Acme news", date_text: str = "Jan 5, 2023"
) -> str:
    link = "" if href is None else f'<a href="{href}"></a>'
    heading = "" if title is None else f"<h3>{title}</h3>"
    content = f'<div class="item_text_content">{heading}<div class="date">{date_text}</div></div>'
    return f'<div class="queryly_item_row">{link}{content}</div>'


def make_page(
    page_no: int,
    cards: Sequence[str] | None,
    crawl_id: int = 1,
    fetched_at: str = "2024-02-01",
) -> tuple:
    html = (
        None
        if cards is None
        else f'<html><body><div id="resultdata">{"".join(cards)}</div></body></html>'
    )
    return (
        crawl_id,
        page_no,
        "A",
        "https://news.example/search/?q=a",
        moment(fetched_at),
        html,
    )


def api_row(
    seq: int,
    url: str | None,
    title: str | None,
    time: str | None = "2023-03-01",
    **fields,
) -> dict:
    return {
        "ingest_seq": seq,
        "symbol": "A",
        "web_url": url,
        "headline": title,
        "pub_date": time,
        **fields,
    }


def web_row(
    seq: int,
    url: str | None,
    title: str | None,
    time: str | None = "2023-03-01",
    **fields,
) -> dict:
    return {
        "ingest_seq": seq,
        "symbol": "A",
        "url": url,
        "title": title,
        "date_text": time,
        **fields,
    }


def make_article(
    article_id: int, title: str | None, time: str | None = "2023-03-01", **fields
) -> dict:
    timestamp = moment(time) if time else None
    return {
        "article_id": article_id,
        "symbol": "A",
        "published_at": timestamp,
        "received_at": timestamp,
        "title": title,
        **fields,
    }


def make_news_df(spark: SparkSession, rows: Iterable[dict | str]) -> DataFrame:
    """Build a ``news_articles`` DataFrame from ``make_article`` rows or from titles, which use their index as the ID."""
    articles = [
        make_article(i, row) if isinstance(row, str) else row
        for i, row in enumerate(rows)
    ]
    return make_df(spark, "news_articles", articles)


def make_articles_df(spark: SparkSession, rows: Iterable[dict | str]) -> DataFrame:
    return select_dated_articles(make_news_df(spark, rows))


def make_bar(date: str, close: float | None, **fields) -> dict:
    prices = {
        "open_price": close,
        "high_price": close,
        "low_price": close,
        "close_price": close,
    }
    return {
        "symbol": "A",
        "trade_date": parse_date(date),
        "volume": 100,
        **prices,
        **fields,
    }


def make_daily_bars(start_date: str, closes: Iterable[float], **fields) -> list[dict]:
    return [
        make_bar(
            str(parse_date(start_date) + timedelta(offset)), float(close), **fields
        )
        for offset, close in enumerate(closes)
    ]


def make_revision(
    revision_id: int,
    date: str,
    close: float | None,
    fetched_at: str = "2024-03-01",
    **fields,
) -> dict:
    return make_bar(
        date, close, revision_id=revision_id, fetched_at=moment(fetched_at), **fields
    )
