"""Pagination stop condition: reading ends at the first missing or unusable page."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count_if


def is_in_page_range(page_range: range) -> Column:
    """Check whether ``page_no`` is within the allowed page range."""
    return col("page_no").between(page_range.start, page_range.stop - 1)


def is_page_reachable(
    chain_keys: Sequence[str], is_usable: Column, page_range: range
) -> Column:
    """Check whether all preceding pages in the chain are present and usable. Assumes one row per page."""
    preceding_window = (
        Window.partitionBy(*chain_keys)
        .orderBy("page_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_usable_count = count_if(is_usable & is_in_page_range(page_range)).over(
        preceding_window
    )
    return is_in_page_range(page_range) & (
        preceding_usable_count == col("page_no") - page_range.start
    )


def truncate_page_chain(
    pages: DataFrame, chain_keys: Sequence[str], is_usable: Column, page_range: range
) -> DataFrame:
    """Keep each chain's pages before the first missing or unusable one. The page limit bounds the window size."""
    usable_pages = pages.filter(is_in_page_range(page_range) & is_usable)
    return (
        usable_pages.withColumn(
            "_reached", is_page_reachable(chain_keys, is_usable, page_range)
        )
        .filter("_reached")
        .drop("_reached")
    )
