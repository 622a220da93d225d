"""SQL fragments shared by the ``*_sql`` modules.

Those modules provide DuckDB reference implementations of the queries, written for clarity rather than performance.
The tests run them against the same tables and compare their output with the Spark results.
"""

from __future__ import annotations

WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x{85}\p{Z}]"


def strip_whitespace(text: str) -> str:
    """Build SQL that trims leading and trailing whitespace, treating null as an empty string."""
    return f"regexp_replace(coalesce({text}, ''), '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def parse_utc_timestamp(text: str) -> str:
    """Build SQL that parses a string in any supported format to a timezone-naive UTC timestamp, or null on failure."""
    text = strip_whitespace(text)
    datetime_pattern = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d"
    return rf"""CASE
        WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') THEN try_strptime({text}, '%Y-%m-%d')
        WHEN regexp_full_match({text}, '{datetime_pattern}Z?') THEN try_cast({text}[:19] AS TIMESTAMP)
        WHEN regexp_full_match({text}, '{datetime_pattern}[+-]\d\d:?\d\d')
            THEN make_timestamp(epoch_us(try_cast({text} AS TIMESTAMPTZ)))
        WHEN regexp_full_match({text}, '[A-Za-z]+ \d\d?, \d{{4}}') THEN try_strptime({text}, ['%b %d, %Y', '%B %d, %Y'])
        WHEN regexp_full_match({text}, '\d\d/\d\d/\d{{4}}') THEN try_strptime({text}, '%m/%d/%Y')
    END"""


def in_study_period(date_expr: str) -> str:
    return f"({date_expr} >= DATE '2023-01-01' AND {date_expr} < DATE '2024-02-01')"


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def simple_return(start_price: str, end_price: str) -> str:
    return f"CASE WHEN {start_price} > 0 AND {end_price} > 0 THEN {end_price} / {start_price} - 1 END"


def correlation(left: str, right: str) -> str:
    has_variance = " AND ".join(
        f"max({expr}) - min({expr}) >= 1e-9" for expr in (left, right)
    )
    return f"CASE WHEN {has_variance} THEN corr({left}, {right}) END"
