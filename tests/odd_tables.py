"""Generate small synthetic price and news tables covering the edge-case symbols and rows that models must handle."""

from __future__ import annotations

import math
import random
from datetime import timedelta
from itertools import product

from pyspark.sql import SparkSession

from marketsignals.sources.tables import table_path
from tests.builders import POLARITIES, VALENCES, make_article, make_bar
from tests.support import parse_date, make_df, moment

# Each symbol's first and last trading day.
DATE_RANGES = {
    "USUAL": ("2022-12-20", "2024-02-10"),
    "NO_NEWS": ("2023-01-01", "2024-01-31"),
    "FEW_NEWS": ("2023-01-01", "2024-01-31"),
    "FLAT": ("2023-06-01", "2024-01-31"),
    "TOO_SHORT_FOR_SOME_MODELS": ("2023-11-20", "2024-01-31"),
    "NO_HOLDOUT": ("2023-01-01", "2023-07-01"),
    "ONE_HOLDOUT_DAY": ("2023-07-01", "2024-01-01"),
    "HOLDOUT_ONLY": ("2024-01-01", "2024-01-31"),
}
ARTICLE_COUNTS = {
    "USUAL": 500,
    "FEW_NEWS": 4,
    "FLAT": 40,
    "NO_HOLDOUT": 150,
    "NO_PRICES": 30,
}
INVALID_BAR_FIELDS = [
    {"close_price": math.nan},
    {"close_price": 0.0},
    {"open_price": None},
    {"high_price": math.inf},
    {"low_price": 999.0},
    {"volume": 0},
    {"volume": None},
    {"volume": -5},
]


def _generate_bars(rng: random.Random) -> list[dict]:
    bars = []
    for symbol, (start, end) in DATE_RANGES.items():
        close = 50.0
        for date in (
            parse_date(start) + timedelta(offset)
            for offset in range((parse_date(end) - parse_date(start)).days + 1)
        ):
            close *= 1 if symbol == "FLAT" else rng.lognormvariate(0, 0.02)
            low = close - rng.random()
            high = close + rng.random()
            prices = {
                "open_price": rng.uniform(low, high),
                "high_price": high,
                "low_price": low,
            }
            if date.weekday() < 5:
                bars.append(
                    make_bar(
                        str(date),
                        close,
                        symbol=symbol,
                        volume=rng.randrange(100, 900),
                        **prices,
                    )
                )
    for i, invalid_fields in enumerate(INVALID_BAR_FIELDS, start=1):
        bars[35 * i] |= invalid_fields
    return [*bars, *bars[::9], *[bars[100]] * 500]


def _generate_news(rng: random.Random) -> list[dict]:
    words = ["".join(letters) for letters in product("abcdé", repeat=2)] + [
        "good",
        "BAD",
        "very",
        "not",
        "the",
    ] * 2
    news = []
    for symbol, count in ARTICLE_COUNTS.items():
        for _ in range(count):
            published_at = moment("2022-12-15") + timedelta(hours=rng.randrange(10_000))
            title, summary = (
                " ".join(rng.choices(words, k=rng.randint(2, 9))) for _ in range(2)
            )
            news.append(
                make_article(
                    len(news),
                    f"{title}!",
                    str(published_at),
                    symbol=symbol,
                    summary=rng.choice([summary, None]),
                )
            )
    invalid_articles = [
        make_article(-1, "good", time=None),
        make_article(-2, None, summary=" \xa0"),
    ]
    articles_without_terms = [
        make_article(-3, "the x 🚀", symbol="FEW_NEWS"),
        make_article(-4, "?", symbol="ONE_HOLDOUT_DAY"),
    ]
    return [
        *news,
        *news[::7],
        *[news[0]] * 300,
        *invalid_articles,
        *articles_without_terms,
    ]


def write_edge_case_tables(spark: SparkSession, folder: str) -> None:
    rng = random.Random(17)
    tables = {
        "price_bars": _generate_bars(rng),
        "news_articles": _generate_news(rng),
        "valence_lexicon": list(VALENCES),
        "polarity_lexicon": list(POLARITIES),
        "stop_words": [("the",)],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        make_df(spark, name, rows).write.parquet(table_path(folder, name))
