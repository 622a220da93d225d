"""Parquet input tables and their declared schemas. Timestamps are UTC, stored as ``timestamp_ntz``."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from marketsignals.sources.folders import Folder

_BAR_SCHEMA = (
    "symbol string, trade_date date, open_price double, high_price double, low_price double, "
    "close_price double, volume bigint"
)

SCHEMAS = {
    "price_bars": _BAR_SCHEMA,
    "bar_revisions": f"revision_id bigint, {_BAR_SCHEMA}, fetched_at timestamp_ntz",
    "events": "event_id bigint, ts timestamp_ntz, event_type string, value double",
    "news_articles": (
        "article_id bigint, symbol string, published_at timestamp_ntz, title string, summary string, "
        "url string, source string, received_at timestamp_ntz, tone_label int"
    ),
    "api_feed": (
        "ingest_seq bigint, symbol string, query_text string, headline string, snippet string, "
        "web_url string, pub_date string, desk string, section_name string, type_of_material string, "
        "document_type string, uri string, month_bucket string"
    ),
    "web_feed": "ingest_seq bigint, symbol string, title string, url string, date_text string, summary string",
    "api_responses": (
        "response_id bigint, query_id bigint, month_start date, page_no int, http_status int, "
        "fetched_at timestamp_ntz, body string"
    ),
    "web_pages": "crawl_id bigint, page_no int, symbol string, page_url string, fetched_at timestamp_ntz, html string",
    "search_queries": "query_id bigint, symbol string, query_text string",
    "topic_keywords": "symbol string, topic string, keyword string",
    "stop_words": "word string",
    "valence_lexicon": "token string, valence double, booster double, is_negation boolean",
    "polarity_lexicon": "token string, polarity double, intensity double, is_modifier boolean, is_negation boolean",
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(frame: DataFrame, columns: Iterable[str], input_name: str) -> None:
    """Fail fast with ``MissingColumnsError`` if ``frame`` is missing any of ``columns``."""
    missing = sorted(set(columns) - set(frame.columns))
    if missing:
        raise MissingColumnsError(f"{input_name} lacks {', '.join(missing)}")


def table_columns(name: str) -> list[str]:
    """Return the declared column names of an input table."""
    return [field.split()[0] for field in SCHEMAS[name].split(",")]


def table_path(data_dir: str, name: str) -> str:
    """Return the table path ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_validated_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet with the declared schema of table ``name``, raising an error if a column is missing.

    Without this check, Spark would read a missing column as all nulls.
    """
    require_columns(spark.read.parquet(path), table_columns(name), f"{name} at {path}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from any query plan."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    )
    return spark.range(0).select(*null_columns).limit(0)


def small_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame of constants or fitted values via Arrow, so reading it needs no Python worker."""
    if not rows:
        return empty_table(spark, schema)
    fields = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(list(zip(*rows, strict=True)), names=fields.names), fields
    ).coalesce(1)


def with_default_symbol(df: DataFrame, symbol: str | None) -> DataFrame:
    """Add ``symbol``, if given, as a literal column when ``df`` has no symbol column, as in single-stock files."""
    return (
        df
        if symbol is None or "symbol" in df.columns
        else df.withColumn("symbol", lit(symbol))
    )


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    Folder(frame.sparkSession, path).require_replaceable()
    frame.write.mode("overwrite").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
