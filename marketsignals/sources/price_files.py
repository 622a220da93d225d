"""Read downloaded price CSVs with a single header row or a multi-row header that includes the ticker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, format_string, raise_error, when

from marketsignals.operators.bars import PRICE_COLUMNS
from marketsignals.operators.rows import union_all
from marketsignals.sources.csv_files import scan_csv_layouts
from marketsignals.sources.tables import (
    SCHEMAS,
    empty_table,
    require_columns,
    table_columns,
    with_default_symbol,
)

# Maps the column names used by download tools to the canonical names.
_COLUMN_ALIASES = {
    "ticker": "symbol",
    "date": "trade_date",
    "open": "open_price",
    "high": "high_price",
    "low": "low_price",
    "close": "close_price",
}


def _parse_bars(df: DataFrame, symbol: str | None) -> DataFrame:
    df = df.withColumnsRenamed(
        {
            alias: name
            for alias, name in _COLUMN_ALIASES.items()
            if name not in df.columns
        }
    )
    if "trade_date" not in df.columns:
        # A table with two-level columns, saved with its index, has 'Price', 'Ticker' and 'Date' above the dates.
        df = df.withColumnRenamed("price", "trade_date")
    data_row_marker = (
        col("symbol")
        if "symbol" in df.columns
        else col("close_price").try_cast("double")
    )
    df = with_default_symbol(df, symbol)
    require_columns(df, table_columns("price_bars"), "a price file")
    date_text = col("trade_date")
    is_header_row = data_row_marker.isNull() & (
        date_text.isNull() | date_text.isin("Ticker", "Date")
    )
    trade_date = coalesce(
        when(date_text.rlike(r"^\s*\d{4}-\d\d-\d\d"), date_text.try_cast("date")),
        raise_error(
            format_string("unreadable trade date '%s' for %s", date_text, "symbol")
        ),
    )
    # When some volumes are missing, download tools write the rest as floats.
    volume = coalesce(
        col("volume").try_cast("bigint"),
        col("volume").try_cast("double").try_cast("bigint"),
    )
    return df.filter(~is_header_row).select(
        "symbol",
        trade_date.alias("trade_date"),
        *(col(name).try_cast("double").alias(name) for name in PRICE_COLUMNS),
        volume.alias("volume"),
    )


def scan_price_files(
    spark: SparkSession, path: str, symbol: str | None = None
) -> DataFrame:
    """Read the CSV files under ``path`` into the ``price_bars`` schema.

    An unparseable price or volume becomes null. An unparseable date fails the job, because an undated bar
    would shift all subsequent lags and moving averages. Files without a symbol column require ``symbol``.
    """
    bar_dfs = [
        _parse_bars(raw_df, symbol)
        for raw_df in scan_csv_layouts(spark, path, multi_line=False)
    ]
    return union_all(bar_dfs) if bar_dfs else empty_table(spark, SCHEMAS["price_bars"])
