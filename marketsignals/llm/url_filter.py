"""Allow or block URLs by explicit rules, falling back to naive Bayes on their tokens when no rule matches."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    lit,
    regexp_replace,
    size,
    split,
    when,
    zeroifnull,
)

from marketsignals.llm.texts import count_words, letter_words
from marketsignals.operators.skew import join_lookup, repartition_small_input
from marketsignals.sources.scratch import materialize
from marketsignals.sources.tables import small_table

# Host name keywords for common categories of unwanted site: adult, gambling, drugs, piracy, fraud and advertising.
UNWANTED_WORDS = """
    adult escort porn xxx bets betting casino gambling jackpot poker pills viagra torrent warez malware phishing spam
    ads adserver
""".split()

_MARKUP = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<[^<>]*>|&#?\w+;"
_LISTED_WORD_SHARE = 1e-4


@dataclass(frozen=True)
class UrlModel:
    """Model of the log odds of blocking: a ``prior`` and a table with an additive ``weight`` per ``token``."""

    prior: float
    weights: DataFrame


def page_word_counts(
    pages: DataFrame, seed_words: Sequence[str] = UNWANTED_WORDS
) -> DataFrame:
    """Count the words in ``html`` for segmentation, adding pseudocounts that make ``seed_words`` fairly common."""
    texts = repartition_small_input(pages.select("html")).select(
        regexp_replace("html", _MARKUP, " ").alias("text")
    )
    counts = materialize(count_words(texts, letter_words), "page-words")
    pseudocount = 1 + int(
        _LISTED_WORD_SHARE * (counts.agg(F.sum("count")).first()[0] or 0)
    )
    return counts.union(
        small_table(
            pages.sparkSession,
            [(word, pseudocount) for word in seed_words],
            "word string, count long",
        )
    )


def label_by_words(
    urls: DataFrame, unwanted_words: Sequence[str] = UNWANTED_WORDS
) -> DataFrame:
    """Weakly label ``tokenize_urls`` rows as ``blocked`` if a host word is unwanted, for use without ground truth."""
    return urls.withColumn(
        "blocked",
        arrays_overlap("tokens", lit([f"host:{word}" for word in unwanted_words])),
    )


def fit_url_model(labelled: DataFrame, smoothing: float = 1.0) -> UrlModel:
    """Fit multinomial naive Bayes on all rows of ``labelled(tokens, blocked)`` that have a label.

    Each token's ``smoothing`` pseudocount is split in proportion to class size. An equal split would bias every rare
    word towards the minority class. With fewer than two classes, only the prior is used.
    """
    labelled = labelled.select(
        "tokens", col("blocked").cast("boolean").alias("blocked")
    ).dropna()
    class_sizes = labelled.groupBy("blocked").agg(
        count("*").alias("urls"), F.sum(size("tokens")).alias("tokens")
    )
    totals = {False: (0, 0), True: (0, 0)} | {
        row.blocked: (row.urls, row.tokens) for row in class_sizes.collect()
    }
    total_tokens = totals[False][1] + totals[True][1]
    rates = {
        label: count_if(col("blocked") == label) * (total_tokens / max(token_count, 1))
        + smoothing
        for label, (_, token_count) in totals.items()
    }
    tokens = labelled.select("blocked", explode("tokens").alias("token"))
    weights = tokens.groupBy("token").agg(
        F.log(rates[True] / rates[False]).alias("weight")
    )
    weights = weights.filter(lit(totals[False][1] > 0 and totals[True][1] > 0))
    return UrlModel(
        log((totals[True][0] + 1) / (totals[False][0] + 1)),
        materialize(weights, "url-weights"),
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``ruling`` for each ``row``, joining on host suffixes."""
    rules = rules.filter("host IS NOT NULL AND verdict IN ('allow', 'block')")
    rules = rules.selectExpr(
        "lower(host) AS suffix", "coalesce(path, '') AS prefix", "verdict AS ruling"
    )
    max_depth = rules.agg(F.max(size(split("suffix", r"\.")))).first()[0] or 1
    suffixes = f"array_distinct(transform(sequence(1, {max_depth}), labels -> substring_index(host, '.', -labels)))"
    candidates = urls.selectExpr("row", "path", f"explode({suffixes}) AS suffix")
    matches = join_lookup(candidates, rules, ["suffix"], salt_by=["row"]).filter(
        "startswith(path, prefix)"
    )
    longest_match = expr(
        "max(struct(length(suffix || prefix), ruling, suffix || prefix AS rule))"
    )
    return (
        matches.groupBy("row")
        .agg(longest_match.alias("longest"))
        .select("row", "longest.rule", "longest.ruling")
    )


def classify_urls(
    urls: DataFrame, model: UrlModel, rules: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Classify every row of ``tokenize_urls`` using ``rules(host, path, verdict)`` and the model.

    Returns ``page_id``, ``host``, ``path``, the matched ``rule`` or null, the ``verdict`` (``allow`` or ``block``),
    the model's probability ``block_score``, and the ``tokens``. A rule matches its host and all subdomains if its path
    is a prefix of the URL's path. The longest match wins, with ties going to ``block``. Rules without a host or a valid
    verdict are ignored. If no rule matches, a score above ``threshold`` blocks the URL. A URL without tokens, such as a
    null one, is scored by the prior. Duplicate rows and null ids are preserved.
    """
    tokens = urls.select("row", explode("tokens").alias("token"))
    evidence = join_lookup(tokens, model.weights, ["token"], salt_by=["row"])
    evidence = evidence.groupBy("row").agg(F.sum("weight").alias("evidence"))
    score = 1 / (1 + exp(-model.prior - zeroifnull("evidence")))
    verdict = coalesce(
        "ruling", when(score > threshold, "block").otherwise("allow")
    ).alias("verdict")
    joined = urls.join(evidence, "row", "left").join(
        _match_rules(urls, rules), "row", "left"
    )
    return joined.select(
        "page_id", "host", "path", "rule", verdict, score.alias("block_score"), "tokens"
    )
