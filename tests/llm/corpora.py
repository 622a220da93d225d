"""Small test corpora. All words, insults, questions and addresses here and in the tests are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

SYLLABLES = {
    "aa": "ka lo mi nu pe ra si to".split(),
    "bb": "sch ung ver ein keit zu ö ü".split(),
    "cc": "да но ли ми ра ст ко ве".split(),
}

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "score",
    "row",
    "node",
    "size",
    "count",
    "tokens",
    "language",
    "verdict",
    "component_id",
    "ids",
    "_salt",
)


def words(rng: random.Random, num_words: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.choice([1, 1, 2, 3])))
        for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    """Generate ``num_words`` random words, grouped into ten-word sentences."""
    tokens = words(rng, num_words, language)
    return " ".join(
        " ".join(tokens[start : start + 10]).capitalize() + "."
        for start in range(0, num_words, 10)
    )


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return null, empty, blank, non-alphabetic, very long and duplicate rows, a null ID and an ID with two texts."""
    long_text = random_text(random.Random(0), 60_000)
    texts = [
        None,
        "",
        " \t\n",
        "12 + 34 = 46",
        "one",
        long_text,
        "x" * 100_000,
        "\x00 ▁ 🚀 e\u0301\u00a0",
    ]
    rows = [(first_id + i, text) for i, text in enumerate(texts)]
    return [
        *rows,
        *[(first_id + 20, "Kalo mi nu.")] * 2,
        (None, "Pe rasi to."),
        (first_id + 4, "two"),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang])`` tuples and add the ``CONFLICTING_COLUMNS``."""
    df = make_df(
        spark,
        "doc_id long, text string, lang string",
        [(*row, None)[:3] for row in rows],
    )
    return df.coalesce(num_partitions).selectExpr(
        "*", *(f"'other' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect ``columns`` into a dict keyed by the first column of ``df``, as tuples or, for one column, scalars."""
    rows = df.select(df.columns[0], *columns).collect()
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using naive set merging."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
