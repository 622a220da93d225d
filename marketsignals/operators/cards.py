"""Extract and clean result cards from stored search pages, and compute crawl statistics."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from marketsignals.functions.links import escape_bare_ampersands, resolve_link
from marketsignals.functions.text import clean_text
from marketsignals.functions.times import parse_timestamp
from marketsignals.operators.corpus import dedup_by_title_time, dedup_by_url
from marketsignals.operators.paging import (
    truncate_page_chain,
    is_page_reachable,
    is_in_page_range,
)
from marketsignals.operators.rows import with_columns_evaluated_once
from marketsignals.operators.skew import join_lookup, repartition_small_input
from marketsignals.settings import STUDY_PERIOD, Period
from marketsignals.sources.scratch import materialize

MAX_PAGES = 15
CARD_ORDER = ("crawl_id", "page_no", "card_no")
TEXT_FIELDS = ("title", "summary", "date_text")
CARD_FIELDS = ("url", *TEXT_FIELDS)

# HTML elements that never have an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_LEADING_ZEROS = re.compile(r"&#0+(?=[0-9])")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,}")


@dataclass(frozen=True)
class CardLayout:
    """CSS selectors for a site's result cards. Each is ``tag``, ``#id``, ``.class`` or ``tag.class``.

    ``time_formats`` lists any additional date formats the site uses; see ``parse_timestamp``.
    """

    results: str = "#resultdata"
    card: str = ".queryly_item_row"
    text_block: str = "div.item_text_content"
    title: str = "h3"
    summary: str = "h4"
    date_text: str = ".date"
    time_formats: tuple[str, ...] = ()


DEFAULT_LAYOUT = CardLayout()


class _ElementScope(NamedTuple):
    """Parser state inside an open element, including state inherited from its ancestors."""

    tag: str = ""
    in_results: bool = False
    cards: tuple[dict, ...] = ()
    cards_in_text_block: tuple[dict, ...] = ()
    open_fields: tuple[list[str], ...] = ()


class _LinkParser(HTMLParser):
    """Extracts ``href`` from one start tag, working around Python's parser decoding attributes like text."""

    def __init__(self, tag: str) -> None:
        super().__init__()
        self.href: str | None = None
        self.feed(escape_bare_ampersands(tag))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.href = dict(reversed(attrs)).get("href")


class _CardParser(HTMLParser):
    """Collects the raw ``href`` and text fragments of each card on a page, in document order."""

    def __init__(self, layout: CardLayout) -> None:
        super().__init__()
        self.cards: list[dict] = []
        self._layout = layout
        self._scopes = [_ElementScope()]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        attributes = dict(reversed(attrs))
        selectors = {tag, f"#{attributes.get('id')}"}
        for class_name in (attributes.get("class") or "").split():
            selectors.update((f".{class_name}", f"{tag}.{class_name}"))

        _, in_results, cards, cards_in_text_block, open_fields = self._scopes[-1]
        if tag == "a":
            raw_tag = self.get_starttag_text()
            for card in cards:
                card.setdefault(
                    "href",
                    (
                        _LinkParser(raw_tag).href
                        if "&" in raw_tag
                        else attributes.get("href")
                    ),
                )
        for card in cards_in_text_block:
            for field in TEXT_FIELDS:
                if field not in card and getattr(self._layout, field) in selectors:
                    open_fields += (card.setdefault(field, []),)
        if self._layout.text_block in selectors:
            cards_in_text_block = cards
        if in_results and self._layout.card in selectors:
            self.cards.append({})
            cards += (self.cards[-1],)
        if tag in ("script", "style"):
            open_fields = ()
        in_results = in_results or self._layout.results in selectors
        if tag not in _VOID_TAGS:
            self._scopes.append(
                _ElementScope(tag, in_results, cards, cards_in_text_block, open_fields)
            )

    def handle_endtag(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        for depth in range(len(self._scopes) - 1, 0, -1):
            if self._scopes[depth].tag == tag:
                del self._scopes[depth:]
                return

    def handle_data(self, data: str) -> None:
        for fragments in self._scopes[-1].open_fields:
            fragments.append(data)


def _parse_cards(html: str | None, page_url: str, layout: CardLayout) -> list[tuple]:
    parser = _CardParser(layout)
    # Python's parser raises on "<![" and overlong character references. Browsers treat them as a comment
    # and a replacement character, respectively.
    parser.feed(
        _OVERLONG_REFERENCE.sub(
            "&#0", _LEADING_ZEROS.sub("&#", html or "").replace("<![", "<! [")
        )
    )
    parser.close()
    return [
        (
            resolve_link(page_url, card.get("href")),
            *("".join(card.get(field, ())) for field in TEXT_FIELDS),
        )
        for card in parser.cards
    ]


def parse_pages(pages: DataFrame, layout: CardLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Parse ``html`` into a ``cards`` array that replaces it, empty if the page is missing or has no cards.

    Spark's XML functions reject ordinary HTML, so this step uses Python's lenient parser on Arrow
    batches. It runs in the scan stage, so only the extracted cards are passed downstream.
    """
    cards_type = pa.list_(pa.struct([(name, pa.string()) for name in CARD_FIELDS]))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            page_rows = zip(batch["html"], batch["page_url"], strict=True)
            cards = [
                _parse_cards(html.as_py(), page_url.as_py(), layout)
                for html, page_url in page_rows
            ]
            yield batch.drop_columns(["html"]).append_column(
                "cards", pa.array(cards, cards_type)
            )

    null_cards = lit(None).cast(
        f"array<struct<{', '.join(f'{name}: string' for name in CARD_FIELDS)}>>"
    )
    schema = pages.drop("html").withColumn("cards", null_cards).schema
    return repartition_small_input(pages).mapInArrow(parse_batches, schema)


def _explode_cards(parsed: DataFrame) -> DataFrame:
    cards = parsed.select("*", posexplode("cards").alias("card_no", "card"))
    fields = {"url": col("card.url")} | {
        name: clean_text(f"card.{name}") for name in TEXT_FIELDS
    }
    return cards.withColumns(fields).drop("cards", "card")


def extract_result_cards(
    pages: DataFrame, layout: CardLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return one row per card with the page columns, ``card_no``, an absolute ``url`` and cleaned text fields."""
    return _explode_cards(parse_pages(pages, layout))


def clean_web_cards(
    pages: DataFrame,
    period: Period = STUDY_PERIOD,
    max_pages: int = MAX_PAGES,
    layout: CardLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return each symbol's deduplicated, in-period articles from the pages its crawls reached.

    URLs are deduplicated before validation, matching a crawler that tracks seen URLs. If the first
    card for a URL is invalid, later valid duplicates are therefore dropped too.
    """
    page_numbers = range(1, max_pages + 1)
    parsed = parse_pages(pages.filter(is_in_page_range(page_numbers)), layout)
    cards = _explode_cards(
        truncate_page_chain(parsed, ["crawl_id"], size("cards") > 0, page_numbers)
    )
    deduped = dedup_by_url(cards.dropna(subset=["url"]), CARD_ORDER)
    timestamped = with_columns_evaluated_once(
        deduped, published_at=parse_timestamp("date_text", layout.time_formats)
    )
    valid_cards = timestamped.filter(
        col("title").isNotNull() & period.contains("published_at")
    )
    return dedup_by_title_time(valid_cards, CARD_ORDER).select(
        "symbol", "url", "title", "date_text", "summary", "published_at"
    )


def compute_page_stats(
    pages: DataFrame, max_pages: int = MAX_PAGES, layout: CardLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Compute each page's reachability, card count, new URL count and the crawl's running URL total."""
    page_numbers = range(1, max_pages + 1)
    parsed = parse_pages(pages, layout).select(
        "crawl_id",
        "page_no",
        size("cards").cast("bigint").alias("cards_found"),
        array_compact("cards.url").alias("urls"),
    )
    parsed = materialize(parsed, "page-links")

    # Apply the windows only to pages within the limit, to bound the size of the seen-URL list.
    window = Window.partitionBy("crawl_id").orderBy("page_no")
    seen_urls = flatten(
        collect_list("urls").over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    in_range = (
        parsed.filter(is_in_page_range(page_numbers))
        .withColumn(
            "is_read",
            is_page_reachable(["crawl_id"], col("cards_found") > 0, page_numbers),
        )
        .withColumn(
            "new_urls",
            when(col("is_read"), size(array_except("urls", seen_urls))).otherwise(0),
        )
        .withColumn("total_urls", F.sum("new_urls").over(window))
    )
    totals = in_range.groupBy("crawl_id").agg(F.max("total_urls").alias("crawl_urls"))
    skipped = join_lookup(
        parsed.filter(~is_in_page_range(page_numbers)),
        totals,
        ["crawl_id"],
        "left",
        salt_by=["page_no"],
    )
    carried_total = coalesce(
        when(col("page_no") > max_pages, col("crawl_urls")), lit(0)
    )
    skipped = skipped.withColumns(
        {"is_read": lit(False), "new_urls": lit(0), "total_urls": carried_total}
    )
    return in_range.unionByName(skipped.drop("crawl_urls")).select(
        "crawl_id",
        "page_no",
        "is_read",
        "cards_found",
        col("new_urls").cast("bigint"),
        "total_urls",
    )


def aggregate_link_occurrences(cards: DataFrame) -> DataFrame:
    """Return the first occurrence, last seen time and count per symbol and URL. Supports streaming input."""
    first_seen = F.min(
        struct(col("fetched_at").alias("first_seen_at"), *CARD_ORDER, "title")
    )
    return (
        cards.dropna(subset=["url"])
        .groupBy("symbol", "url")
        .agg(
            first_seen.alias("first"),
            F.max("fetched_at").alias("last_seen_at"),
            count("*").alias("times_seen"),
        )
        .select("symbol", "url", "first.*", "last_seen_at", "times_seen")
        .drop("card_no")
    )
