"""Standardize the API and web feeds to a common article schema, regardless of source column names."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, convert_timezone, count, count_if, lit, when

from marketsignals.functions.text import fill_empty_text, strip_text
from marketsignals.functions.times import parse_timestamp, parse_with_format
from marketsignals.operators.rows import with_columns_evaluated_once
from marketsignals.settings import STUDY_PERIOD, Period
from marketsignals.sources.tables import MissingColumnsError, require_columns

# Sort order for deduplication; 'api' sorts before 'web'. Files without ingest_seq were written in
# chronological order, so the timestamp and then the raw URL serve as fallbacks.
INGEST_ORDER = ("source", "ingest_seq", "published_at", "raw_url")
ARTICLE_COLUMNS = (
    "source",
    "ingest_seq",
    "symbol",
    "published_at",
    "title",
    "summary",
    "url",
)


@dataclass(frozen=True)
class FeedLayout:
    """A feed's known column names for each field, in order of preference."""

    source: str
    title: tuple[str, ...]
    summary: tuple[str, ...]
    url: tuple[str, ...]
    time: tuple[str, ...]


API_FEED = FeedLayout(
    "api",
    title=("headline",),
    summary=("snippet",),
    url=("web_url", "url"),
    time=("pub_date",),
)
WEB_FEED = FeedLayout(
    "web",
    title=("title",),
    summary=("summary",),
    url=("url",),
    time=("published_at", "date", "date_text"),
)


def find_column(df: DataFrame, candidates: Sequence[str], description: str) -> str:
    """Return the first of ``candidates`` that is a column of ``df``, or raise ``MissingColumnsError``."""
    for name in candidates:
        if name in df.columns:
            return name
    raise MissingColumnsError(
        f"{description} lacks {' or '.join(candidates)}; it has {', '.join(df.columns)}"
    )


def with_published_at(
    df: DataFrame, time_col: str, time_formats: Sequence[str] = ()
) -> DataFrame:
    """Add ``published_at`` in UTC from ``time_col``, which may be a string, date or timestamp column."""
    data_type = dict(df.dtypes)[time_col]
    if data_type == "string":
        stripped = df.withColumn("published_at", strip_text(time_col))
        return with_columns_evaluated_once(
            stripped, published_at=parse_timestamp("published_at", time_formats)
        )
    naive_ts = col(time_col).cast("timestamp_ntz")
    utc_ts = (
        convert_timezone(None, lit("UTC"), naive_ts)
        if data_type == "timestamp"
        else naive_ts
    )
    return df.withColumn("published_at", utc_ts)


def standardize_feed(
    feed: DataFrame, layout: FeedLayout, time_formats: Sequence[str] = ()
) -> DataFrame:
    """Map each feed row to an article with trimmed, non-null text and a UTC timestamp (null if unparseable).

    A missing summary column yields empty summaries. A missing title, URL or time column raises an error.
    """
    description = f"the {layout.source} feed"
    require_columns(feed, ["symbol"], description)
    title, url, time = (
        find_column(feed, names, description)
        for names in (layout.title, layout.url, layout.time)
    )
    summary = next(
        (strip_text(name) for name in layout.summary if name in feed.columns), lit("")
    )
    has_ingest_seq = "ingest_seq" in feed.columns
    return with_published_at(feed, time, time_formats).select(
        lit(layout.source).alias("source"),
        (col("ingest_seq") if has_ingest_seq else lit(None))
        .cast("bigint")
        .alias("ingest_seq"),
        "symbol",
        "published_at",
        fill_empty_text(strip_text(title)).alias("title"),
        fill_empty_text(summary).alias("summary"),
        fill_empty_text(strip_text(url)).alias("url"),
        (lit(None) if has_ingest_seq else col(url)).cast("string").alias("raw_url"),
    )


def union_feeds(api_feed: DataFrame, web_feed: DataFrame) -> DataFrame:
    """Standardize both feeds and union them without dropping any rows."""
    return standardize_feed(api_feed, API_FEED).unionByName(
        standardize_feed(web_feed, WEB_FEED)
    )


def detect_time_formats(
    feed: DataFrame, layout: FeedLayout, time_formats: Sequence[str]
) -> DataFrame:
    """Return each feed row's ``time_text``, ``published_at`` and first matching format as ``time_form``.

    ``time_form`` is ``standard`` or one of ``time_formats`` if parsing succeeds, else ``missing`` or ``unreadable``.
    """
    time_col = find_column(feed, layout.time, f"the {layout.source} feed")
    time_text = strip_text(time_col).alias("time_text")
    df = feed.select(
        lit(layout.source).alias("source"), "ingest_seq", "symbol", time_text
    )
    parsed = with_columns_evaluated_once(
        df, published_at=parse_timestamp("time_text", time_formats)
    )
    format_label = when(fill_empty_text(col("time_text")) == "", "missing")
    format_label = format_label.when(
        parse_timestamp("time_text").isNotNull(), "standard"
    )
    for time_format in time_formats:
        format_label = format_label.when(
            parse_with_format("time_text", time_format).isNotNull(), time_format
        )
    return parsed.withColumn("time_form", format_label.otherwise("unreadable"))


def summarize_time_formats(
    detected_formats: DataFrame, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Compute total and in-period row counts and the timestamp range per symbol, source and ``time_form``."""
    return detected_formats.groupBy("symbol", "source", "time_form").agg(
        count("*").alias("feed_rows"),
        count_if(period.contains("published_at")).alias("rows_in_period"),
        F.min("published_at").alias("first_time"),
        F.max("published_at").alias("last_time"),
    )
