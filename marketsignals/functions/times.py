"""Publication timestamp parsing and date truncation."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, date_format, expr, trunc

from marketsignals.functions.text import sql_string

_MONTHS = "january february march april may june july august september october november december".split()

_ISO_TIME = r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d"
_ISO_IN_UTC = rf"\A(?!0000)(\d{{4}}-\d\d-\d\d|{_ISO_TIME}(Z|[+-]00:?00)?)\z"
_ISO_WITH_OFFSET = rf"\A(?!0000){_ISO_TIME}[+-]([01]\d|2[0-3]):?[0-5]\d\z"

# Date-only formats, mapping each validation regex to its Spark datetime pattern.
_ENGLISH_DATES = {
    rf"(?i)\A({'|'.join(month[:3] for month in _MONTHS)}) \d\d?, (?!0000)\d{{4}}\z": "MMM d, yyyy",
    rf"(?i)\A({'|'.join(_MONTHS)}) \d\d?, (?!0000)\d{{4}}\z": "MMMM d, yyyy",
}
_STANDARD_DATES = _ENGLISH_DATES | {r"\A\d\d/\d\d/(?!0000)\d{4}\z": "MM/dd/yyyy"}
_SLASH_DATE_PATTERN = r"\A\d\d?/\d\d?/(?!0000)\d{4}\z"
_AM_PM_PATTERN = r"(?i)\A(.*) (0?[1-9]|1[0-2]):([0-5]\d) ([AP])M\z"


def _parse_by_pattern(text: str, parsers: Mapping[str, str]) -> str:
    branches = (
        f"WHEN {text} RLIKE r'{regex}' THEN {parser}"
        for regex, parser in parsers.items()
    )
    return f"CASE {' '.join(branches)} END"


def _build_date_parsers(text: str, formats: Mapping[str, str]) -> dict[str, str]:
    return {
        regex: f"try_to_date({text}, '{pattern}')::timestamp_ntz"
        for regex, pattern in formats.items()
    }


def _parse_standard(text: str) -> str:
    local_time = f"try_cast(left({text}, 19) AS timestamp_ntz)"
    hours, minutes = (
        f"try_cast(substr({text}, {start}, 2) AS int)" for start in (21, -2)
    )
    offset = f"IF(substr({text}, 20, 1) = '-', -1, 1) * (60 * {hours} + {minutes})"
    parsers = {
        _ISO_IN_UTC: local_time,
        _ISO_WITH_OFFSET: f"{local_time} - make_dt_interval(0, 0, {offset})",
    }
    return _parse_by_pattern(text, parsers | _build_date_parsers(text, _STANDARD_DATES))


def _parse_fractional(text: str) -> str:
    regex = rf"\A({_ISO_TIME})(\.\d{{1,6}})\d{{0,3}}(?!\d)"
    whole_seconds = _parse_standard(f"regexp_replace({text}, r'{regex}', '$1')")
    fraction = f"regexp_extract({text}, r'{regex}', 2)::decimal(7, 6)"
    return _parse_by_pattern(
        text, {regex: f"{whole_seconds} + make_dt_interval(0, 0, 0, {fraction})"}
    )


def _parse_am_pm(text: str) -> str:
    day, hour, minute, am_pm = (
        f"regexp_extract({text}, r'{_AM_PM_PATTERN}', {group})" for group in range(1, 5)
    )
    midnight = _parse_by_pattern(
        day,
        _build_date_parsers(day, _ENGLISH_DATES | {_SLASH_DATE_PATTERN: "M/d/yyyy"}),
    )
    hours = f"int({hour}) % 12 + IF(upper({am_pm}) = 'P', 12, 0)"
    return _parse_by_pattern(
        text,
        {_AM_PM_PATTERN: f"{midnight} + make_dt_interval(0, {hours}, int({minute}))"},
    )


NAMED_FORMATS = {
    "fractional": _parse_fractional,
    "month_first": lambda text: _parse_by_pattern(
        text, _build_date_parsers(text, {_SLASH_DATE_PATTERN: "M/d/yyyy"})
    ),
    "day_first": lambda text: _parse_by_pattern(
        text, _build_date_parsers(text, {_SLASH_DATE_PATTERN: "d/M/yyyy"})
    ),
    "clock": _parse_am_pm,
}


def parse_with_format(column: str, time_format: str) -> Column:
    """Parse timestamps with one of the ``NAMED_FORMATS`` or a Spark datetime pattern. The time zone defaults to UTC.

    ``fractional`` parses a standard timestamp with up to nine fractional digits. ``month_first`` and ``day_first``
    parse ``1/5/2023``. ``clock`` parses ``1/5/2023 3:04 PM`` and ``Jan 5, 2023 3:04 PM``.
    """
    if time_format in NAMED_FORMATS:
        return expr(NAMED_FORMATS[time_format](column))
    if not re.search("[VzOXxZ]", re.sub("'[^']*'", "", time_format)):
        column = f"{column} || ' Z'"
        time_format = f"{time_format} X"
    micros = f"unix_micros(try_to_timestamp({column}, {sql_string(time_format)}))"
    return expr(f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL 1 MICROSECOND * {micros}")


def parse_timestamp(column: str, formats: Sequence[str] = ()) -> Column:
    """Parse a stripped string as a UTC ``timestamp_ntz``, or null if it is malformed or not a valid date or time.

    The standard formats are ``2023-01-05``, optionally with a time of day and ``Z``, ``[+-]HHmm`` or ``[+-]HH:mm``;
    ``Jan 5, 2023``; ``January 5, 2023``; and ``01/05/2023``. A regex validates the input first, because Spark's casts
    would expand partial values such as ``2023`` to a full date. Other values fall back to each of ``formats`` in
    order; see ``parse_with_format``.
    """
    return coalesce(
        expr(_parse_standard(column)),
        *(parse_with_format(column, fallback) for fallback in formats),
    )


def floor_day(column: str) -> Column:
    """Truncate a ``timestamp_ntz`` to its date."""
    return col(column).cast("date")


def floor_month(column: str) -> Column:
    """Truncate a date or ``timestamp_ntz`` to the first day of its month."""
    return trunc(floor_day(column), "month")


def month_label(column: str) -> Column:
    """Format the month as ``yyyy-MM``."""
    return date_format(floor_day(column), "yyyy-MM")
