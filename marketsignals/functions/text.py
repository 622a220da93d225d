"""Whitespace handling and tokenization helpers. The functions take column names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_replace,
    trim,
)

# Unicode whitespace, including non-breaking spaces. Spark's trim and \s match only a few of these.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
# The equivalent regex character class. Java uses a lookup table for single characters but tests ranges one by one.
WHITE_SPACE_CLASS = r"\t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85\p{Z}"


def sql_string(value: str) -> str:
    """Quote a value as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_is_in(expr: str, values: Sequence[str]) -> str:
    """Build a SQL ``IN`` predicate for ``expr``. ``Column.isin`` would make one JVM call per value."""
    return f"({expr} IN ({', '.join(map(sql_string, values))}))" if values else "false"


def _starts_with_visible_ascii_sql(column: str) -> str:
    return f"({column} >= '!' AND {column} < '~')"


def _strip_sql(column: str) -> str:
    """Build SQL to strip whitespace. ``btrim`` decodes the whole string, so skip it if both ends are visible ASCII."""
    last_byte = f"substring(binary({column}), -1)"
    is_stripped = f"{_starts_with_visible_ascii_sql(column)} AND {last_byte} > X'20' AND {last_byte} < X'7F'"
    return f"IF({is_stripped}, {column}, btrim({column}, {sql_string(WHITE_SPACE)}))"


def _has_text_sql(column: str) -> str:
    return f"({_starts_with_visible_ascii_sql(column)} OR trim(LEADING {sql_string(WHITE_SPACE)} FROM {column}) != '')"


def strip_text(column: str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.expr(_strip_sql(column))


def fill_empty_text(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def clean_text(column: str) -> Column:
    """Collapse consecutive whitespace to a single space and trim the result. Blank text becomes null."""
    return nullif(trim(regexp_replace(column, f"[{WHITE_SPACE_CLASS}]+", " ")), lit(""))


def has_text(column: str) -> Column:
    """Return whether the text is non-blank, or null for null input. Stops at the first non-whitespace character."""
    return F.expr(_has_text_sql(column))


def article_text(title: str, summary: str) -> Column:
    """Concatenate the stripped title and summary with a space, skipping null or blank parts."""
    return concat_ws(
        " ",
        *(
            F.expr(f"IF({_has_text_sql(part)}, {_strip_sql(part)}, NULL)")
            for part in (title, summary)
        ),
    )


def normalize_words(column: str) -> Column:
    """Lowercase the text and replace each character other than a letter, digit or underscore with a space."""
    return regexp_replace(lower(column), r"[^\p{L} \p{N}_]", " ")
