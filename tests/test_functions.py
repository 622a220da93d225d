import sys

import pytest

from marketsignals.functions.prices import finite_or_null
from marketsignals.functions.stats import correlation
from marketsignals.functions.text import (
    article_text,
    clean_text,
    normalize_words,
    strip_text,
)
from marketsignals.functions.times import month_label, parse_timestamp
from marketsignals.settings import Period, StudySettings
from tests.support import parse_date, make_df, moment

ALL_WHITE_SPACE = "".join(
    chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
)


def evaluate(spark, expression, inputs, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in inputs])
    return [row[0] for row in df.select(expression).collect()]


def test_all_unicode_whitespace_is_stripped_and_collapsed(spark):
    texts = [
        f"{ALL_WHITE_SPACE}a{ALL_WHITE_SPACE}b{ALL_WHITE_SPACE}",
        ALL_WHITE_SPACE,
        "",
        None,
        "​a",
    ]
    assert evaluate(spark, strip_text("value"), texts) == [
        f"a{ALL_WHITE_SPACE}b",
        "",
        "",
        None,
        "​a",
    ]
    assert evaluate(spark, clean_text("value"), texts) == [
        "a b",
        None,
        None,
        None,
        "​a",
    ]


def test_article_text_concatenates_non_blank_fields(spark):
    df = make_df(
        spark,
        "title string, summary string",
        [(" a  b ", "\xa0c"), (None, "c"), ("a", " "), (None, None)],
    )
    assert [
        row[0] for row in df.select(article_text("title", "summary")).collect()
    ] == ["a  b c", "c", "a", ""]


def test_parse_timestamp_accepts_supported_formats(spark):
    expected = {
        "2023-01-05": "2023-01-05",
        "2023-01-05 14:03:22": "2023-01-05 14:03:22",
        "2023-01-05T14:03:22Z": "2023-01-05 14:03:22",
        "2023-01-02T23:04:05-0500": "2023-01-03 04:04:05",
        "2023-01-01 02:00:00+05:30": "2022-12-31 20:30:00",
        "2023-01-01 02:00:00-00:30": "2023-01-01 02:30:00",
        "2023-03-12 02:30:00": "2023-03-12 02:30:00",
        "Jan 5, 2023": "2023-01-05",
        "SEPTEMBER 05, 2023": "2023-09-05",
        "may 31, 2023": "2023-05-31",
        "02/29/2024": "2024-02-29",
    }
    assert evaluate(spark, parse_timestamp("value"), expected) == list(
        map(moment, expected.values())
    )


def test_parse_timestamp_returns_null_for_invalid_input(spark):
    # Synthetic timestamp strings with unsupported formats or out-of-range values.
    texts = [
        *(
            None,
            "",
            "3 hours ago",
            "2023",
            "2023-01",
            "2023-1-5",
            "2023-01-05Z",
            "2023-01-05 14:03",
            "2023-01-05\n",
        ),
        *(
            "2023-01-05 14:03:22.5",
            "2023-01-05 14:03:22 UTC",
            "2023-01-05 24:00:00",
            "2023-01-05 10:00:00+25:00",
        ),
        *(
            "2023-02-30",
            "0000-00-00",
            "0000-01-01",
            "Feb 29, 2023",
            "Sept 5, 2023",
            "Jan 5 2023",
            "13/01/2023",
        ),
        *("1/5/2023", "٢٠٢٣-01-05"),
    ]
    assert evaluate(spark, parse_timestamp("value"), texts) == [None] * len(texts)


def test_month_label_ignores_session_timezone(spark):
    timestamps = [moment("2023-02-01 00:00:00"), moment("2023-01-31 23:59:59")]
    assert evaluate(spark, month_label("value"), timestamps, "timestamp_ntz") == [
        "2023-02",
        "2023-01",
    ]


def test_non_finite_values_become_null(spark):
    numbers = [1.5, -0.0, float("nan"), float("inf"), float("-inf"), None]
    assert evaluate(spark, finite_or_null("value"), numbers, "double") == [
        1.5,
        0.0,
        None,
        None,
        None,
        None,
    ]


def test_normalize_words_keeps_only_letters_digits_and_underscores(spark):
    texts = ["A Café_1, x2!", "𐐀𐐀🚀岚\xa0½\n٣", ""]
    assert evaluate(spark, normalize_words("value"), texts) == [
        "a café_1  x2 ",
        "𐐨𐐨 岚 ½ ٣",
        "",
    ]


def test_correlation_with_constant_column_is_null(spark):
    df = make_df(
        spark,
        "x double, y double, flat double",
        [(1, 6, 0.1), (2, 4, 0.1), (3, 2, 0.1)],
    )
    assert tuple(df.agg(correlation("x", "y"), correlation("x", "flat")).first()) == (
        pytest.approx(-1),
        None,
    )


def test_period_parsing_and_validation():
    period = Period.parse("2023-11-15/2024-02-01")
    assert period.months == [
        parse_date("2023-11-01"),
        parse_date("2023-12-01"),
        parse_date("2024-01-01"),
    ]
    with pytest.raises(ValueError, match="start before"):
        Period.parse("2023-01-01/2023-01-01")
    with pytest.raises(ValueError, match="after the fit"):
        StudySettings(holdout=period)
