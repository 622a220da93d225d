"""Read and write CSV files (RFC 4180), resolving columns by name from each file's own header."""

from __future__ import annotations

import csv
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, min_by, monotonically_increasing_id
from pyspark.sql.types import StringType, StructField, StructType

from marketsignals.sources.folders import Folder

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # Defaults to the NUL character, which would cause a NUL between two quotes to be dropped.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_GLOB_ESCAPES = str.maketrans({char: "\\" + char for char in "\\*?[]{}"})


def write_news_csv(frame: DataFrame, path: str, order: Sequence[str] = ()) -> None:
    """Overwrite the CSV files at ``path``. Rows are globally sorted by ``order`` when read in file name order.

    The sort uses range partitioning, so a skewed symbol is written by many tasks.
    """
    Folder(frame.sparkSession, path).require_replaceable()
    sorted_df = frame.orderBy(*order) if order else frame
    sorted_df.write.mode("overwrite").options(
        **_CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss"
    ).csv(path)


def _group_files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Group file paths by header line. Executors read the headers; the driver collects one row per file."""
    lines_df = (
        spark.read.text(path, recursiveFileLookup=True)
        .filter((col("_metadata.file_block_start") == 0) & (col("value") != ""))
        .select(
            "_metadata.file_path",
            "value",
            monotonically_increasing_id().alias("line_no"),
        )
    )
    files_by_header: dict[str, list[str]] = {}
    for file_uri, header in sorted(
        lines_df.groupBy("file_path").agg(min_by("value", "line_no")).collect()
    ):
        files_by_header.setdefault(header, []).append(
            unquote(file_uri).translate(_GLOB_ESCAPES)
        )
    return files_by_header


def scan_csv_layouts(
    spark: SparkSession, path: str, *, multi_line: bool = True
) -> list[DataFrame]:
    """Read all files under ``path`` as string columns, returning one DataFrame per distinct header.

    Spark applies one file's header to all files by position, which silently swaps columns under schema
    drift. Column names are lowercased. With ``multi_line`` disabled, large files are split across tasks.
    """
    dfs = []
    for header, files in _group_files_by_header(spark, path).items():
        column_names = next(csv.reader([header.removeprefix("\ufeff")]))
        schema = StructType(
            [StructField(name.strip().lower(), StringType()) for name in column_names]
        )
        dfs.append(
            spark.read.options(**_CSV_OPTIONS, multiLine=multi_line)
            .schema(schema)
            .csv(files)
        )
    return dfs


def scan_layouts(spark: SparkSession, path: str) -> list[DataFrame]:
    """Read a Parquet table or CSV files from ``path``, returning one DataFrame per column layout."""
    files = spark.read.text(path, recursiveFileLookup=True).inputFiles()
    if any(file.endswith(".parquet") for file in files):
        return [spark.read.parquet(path)]
    return scan_csv_layouts(spark, path)
