"""Lexicon-based sentiment scoring, computed by joining exploded tokens to lexicon tables.

All scorers share one scan of the articles. Neighbouring tokens are read from the article's token array,
so no window is needed. Tokenisation, lookups and partial aggregation run in one codegen stage, and only
one narrow row per article is shuffled. The scoring rules are defined in ``sentiment_rules``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, lit

from marketsignals.operators.articles import NEWS_DAY_KEY, with_news_lags
from marketsignals.operators.rows import with_columns_evaluated_once, union_all
from marketsignals.operators.skew import (
    fits_broadcast,
    salted_join,
    repartition_small_input,
)
from marketsignals.sources.scratch import materialize

ARTICLE_KEYS = ("article_id", *NEWS_DAY_KEY)
LOOKBACK_STEPS = (1, 2, 3)
# Columns holding the lowercased tokens around a lexicon hit, keyed by offset from the hit.
WORD_COLUMN_BY_OFFSET = {
    -3: "back_3",
    -2: "back_2",
    -1: "back_1",
    0: "word",
    1: "next_1",
    2: "next_2",
}
# Columns holding the same tokens in their original case.
TOKEN_COLUMN_BY_OFFSET = {
    offset: f"written_{name}" for offset, name in WORD_COLUMN_BY_OFFSET.items()
}


@dataclass(frozen=True)
class Scorer:
    """An article sentiment scorer, defined by a lexicon and SQL expressions.

    Attributes:
        name: the output column for the score.
        lexicon: one row per ``token``, with a ``rating`` if the token counts as a hit, and with ``shift`` and
            ``is_negation`` describing how it modifies a subsequent hit.
        tokens: an expression that tokenises ``text_for_nlp`` into an array.
        hit_score: an expression that scores one hit. It can reference the hit's token position (``place``), its
            ``rating``, the ``text_facts``, the ``WORD_COLUMN_BY_OFFSET`` and ``TOKEN_COLUMN_BY_OFFSET`` columns,
            and ``shift_<n>`` and ``is_negation_<n>`` for each ``n`` in ``LOOKBACK_STEPS``.
        article_score: a SQL template using ``{total}`` (sum of hit scores), ``{hits}`` (hit count) and ``{emphasis}``.
        rating: an expression that adjusts the lexicon's ``rating`` for context; null means no hit.
        emphasis: a numeric expression for the emphasis of the whole text.
        text_facts: additional columns derived from the text and its ``tokens``, computed once per article.
    """

    name: str
    lexicon: DataFrame
    tokens: str
    hit_score: str
    article_score: str
    rating: str = "rating"
    emphasis: str = "0D"
    text_facts: Mapping[str, str] = field(default_factory=dict)


def _case_by_scorer(expressions: Sequence[str]) -> str:
    return f"CASE scorer {' '.join(f'WHEN {idx} THEN {sql}' for idx, sql in enumerate(expressions))} END"


def _explode_tokens(texts: DataFrame, scorers: Sequence[Scorer]) -> DataFrame:
    """Return one row per ``scorer`` and token. Each text has one ``place`` 0 row per scorer, even with no tokens."""
    token_arrays = ", ".join(scorer.tokens for scorer in scorers)
    tokenized = texts.selectExpr(
        "*", f"posexplode_outer(array({token_arrays})) AS (scorer, tokens)"
    )
    text_features = {
        name: expr(
            _case_by_scorer([other.text_facts.get(name, "NULL") for other in scorers])
        )
        for scorer in scorers
        for name in scorer.text_facts
    }
    return (
        with_columns_evaluated_once(
            tokenized,
            emphasis=expr(_case_by_scorer([scorer.emphasis for scorer in scorers])),
            **text_features,
        )
        .selectExpr(
            "* EXCEPT (text_for_nlp)", "posexplode_outer(tokens) AS (index, token)"
        )
        .selectExpr(
            "* EXCEPT (index, token)",
            "coalesce(index, 0) AS place",
            "lower(token) AS word",
        )
    )


def _match_lexicon(tokens: DataFrame, scorers: Sequence[Scorer]) -> DataFrame:
    """Join lexicon entries to ``_explode_tokens`` rows and their preceding tokens, keeping hits and position 0."""
    lexicon = union_all(
        scorer.lexicon.withColumn("scorer", lit(idx))
        for idx, scorer in enumerate(scorers)
    )
    ratings = lexicon.filter("rating IS NOT NULL").selectExpr(
        "scorer", "token AS word", "rating"
    )
    shifters = lexicon.filter("shift IS NOT NULL OR is_negation").select(
        "scorer", "token", "shift", "is_negation"
    )
    can_broadcast = fits_broadcast(lexicon)

    def join_lexicon(df: DataFrame, entries: DataFrame, word_col: str) -> DataFrame:
        if can_broadcast:
            return df.join(broadcast(entries), ["scorer", word_col], "left")
        return salted_join(
            materialize(df, "tokens"),
            entries,
            ["scorer", word_col],
            "left",
            salt_by=["article_id"],
        )

    if can_broadcast:
        # Few tokens are hits. Prefiltering by hash discards the rest several times faster than a string lookup.
        key_hash = F.hash("scorer", "word")
        tokens = tokens.filter(
            expr("place = 0") | key_hash.isin(broadcast(ratings.select(key_hash)))
        )
    # Project only the neighbouring tokens, since a shuffle would copy the whole array for every token.
    context_cols = (
        f"get(tokens, place + {offset}) AS {name}"
        for offset, name in TOKEN_COLUMN_BY_OFFSET.items()
    )
    hits = join_lexicon(
        tokens.selectExpr("* EXCEPT (tokens)", *context_cols), ratings, "word"
    )
    lowercase_cols = (
        f"lower({TOKEN_COLUMN_BY_OFFSET[offset]}) AS {name}"
        for offset, name in WORD_COLUMN_BY_OFFSET.items()
        if offset
    )
    hits = hits.filter("rating IS NOT NULL OR place = 0").selectExpr(
        "*", *lowercase_cols
    )
    for steps in LOOKBACK_STEPS:
        entries = shifters.toDF(
            "scorer",
            WORD_COLUMN_BY_OFFSET[-steps],
            f"shift_{steps}",
            f"is_negation_{steps}",
        )
        hits = join_lexicon(hits, entries, WORD_COLUMN_BY_OFFSET[-steps])
    return hits.withColumn(
        "rating", expr(_case_by_scorer([scorer.rating for scorer in scorers]))
    )


def score_articles(
    articles: DataFrame, scorers: Sequence[Scorer], keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per article with the ``keep`` columns and each scorer's ``<name>_hits`` and ``<name>``.

    Articles without hits score 0. Duplicates are scored in their own partitions and the sums are divided by
    the number of copies, which is cheaper than shuffling all texts to deduplicate first.
    """
    keys = [*ARTICLE_KEYS, *keep]
    hits = _match_lexicon(
        _explode_tokens(
            repartition_small_input(articles.select(*keys, "text_for_nlp")), scorers
        ),
        scorers,
    )
    copy_count = "count_if(scorer = 0 AND place = 0)"
    agg_exprs = []
    for idx, scorer in enumerate(scorers):
        hit_filter = f"FILTER (WHERE scorer = {idx} AND rating IS NOT NULL)"
        stats = {
            "total": f"(sum(score) {hit_filter} / {copy_count})",
            "hits": f"(count(*) {hit_filter} DIV {copy_count})",
            "emphasis": f"max(emphasis) {hit_filter}",
        }
        agg_exprs += [
            f"{stats['hits']} AS {scorer.name}_hits",
            f"{scorer.article_score.format(**stats)} AS {scorer.name}",
        ]
    scored = hits.withColumn(
        "score", expr(_case_by_scorer([scorer.hit_score for scorer in scorers]))
    )
    return scored.groupBy(*keys).agg(*map(expr, agg_exprs))


def aggregate_daily_scores(
    scored: DataFrame, scores: Sequence[str], keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Aggregate by news day: ``article_count``, each score's mean, max and min, and the previous day's count and means.

    With empty ``keys`` the result is a single market-wide series, whose size is bounded by the date range.
    """
    agg_exprs = [
        expr(f"{func}({name}) AS {name}_{func}")
        for name in scores
        for func in ("avg", "max", "min")
    ]
    daily = scored.groupBy(*keys, "news_date").agg(
        count("*").alias("article_count"), *agg_exprs
    )
    return with_news_lags(
        daily, ["article_count", *(f"{name}_avg" for name in scores)], keys
    )


def compute_daily_sentiment(
    articles: DataFrame, scorers: Sequence[Scorer]
) -> DataFrame:
    """Score the articles and aggregate the scores by symbol and news day."""
    return aggregate_daily_scores(
        score_articles(articles, scorers), [scorer.name for scorer in scorers]
    )
