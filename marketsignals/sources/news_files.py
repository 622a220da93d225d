"""Read news feeds and article stores from Parquet tables or CSV files with headers.

Files without a symbol column default to the ``symbol`` argument and are rejected if it is not provided.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketsignals.operators.feeds import (
    API_FEED,
    WEB_FEED,
    FeedLayout,
    find_column,
    standardize_feed,
    with_published_at,
)
from marketsignals.operators.rows import union_all
from marketsignals.sources.csv_files import scan_layouts
from marketsignals.sources.tables import (
    SCHEMAS,
    empty_table,
    require_columns,
    table_columns,
    with_default_symbol,
)


def _read_layouts(
    spark: SparkSession, path: str, table: str, symbol: str | None
) -> list[DataFrame]:
    return [with_default_symbol(df, symbol) for df in scan_layouts(spark, path)] or [
        empty_table(spark, SCHEMAS[table])
    ]


def read_feed(
    spark: SparkSession,
    path: str,
    layout: FeedLayout,
    symbol: str | None = None,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Read a feed into the common article schema. Columns and column order may vary between files."""
    dfs = _read_layouts(spark, path, f"{layout.source}_feed", symbol)
    return union_all(standardize_feed(df, layout, time_formats) for df in dfs)


def read_feeds(
    spark: SparkSession,
    api_path: str,
    web_path: str,
    symbol: str | None = None,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Read the API and web feeds into the common article schema and union them."""
    feeds = ((api_path, API_FEED), (web_path, WEB_FEED))
    return union_all(
        read_feed(spark, path, layout, symbol, time_formats) for path, layout in feeds
    )


def read_keywords(
    spark: SparkSession, path: str, symbol: str | None = None
) -> DataFrame:
    """Read keyword lists into the ``topic_keywords`` schema."""
    columns = table_columns("topic_keywords")
    dfs = _read_layouts(spark, path, "topic_keywords", symbol)
    for df in dfs:
        require_columns(df, columns, f"the keyword list at {path}")
    return union_all(df.select(*columns) for df in dfs)


def _to_article_schema(rows: DataFrame) -> DataFrame:
    require_columns(rows, ["symbol", "title", "summary"], "the news")
    id_column = find_column(rows, ["article_id", "url"], "the news")
    article_id = (
        col(id_column)
        .cast("bigint" if id_column == "article_id" else "string")
        .alias("article_id")
    )
    dated_df = with_published_at(
        rows, find_column(rows, ["published_at", "date"], "the news")
    )
    return dated_df.select(article_id, "symbol", "published_at", "title", "summary")


def read_articles(
    spark: SparkSession, path: str, symbol: str | None = None
) -> DataFrame:
    """Read an article store or a built corpus. A corpus has no IDs, so URLs identify articles within a symbol."""
    return union_all(
        map(_to_article_schema, _read_layouts(spark, path, "news_articles", symbol))
    )
