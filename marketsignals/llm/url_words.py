"""URL tokenization. Concatenated names, like ``bestonlinecasino``, are split by unigram Viterbi segmentation."""

from __future__ import annotations

from collections.abc import Mapping
from math import log
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    collect_list,
    collect_set,
    create_map,
    explode,
    expr,
    flatten,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    translate,
    try_url_decode,
)

from marketsignals.operators.skew import join_lookup
from marketsignals.sources.scratch import materialize

# Maximum length of a DNS label. A longer run of letters is segmented in chunks of this length.
MAX_NAME_LENGTH = 63
MAX_WORD_LENGTH = 24

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def segment_name(name: str, counts: Mapping[str, int], total: int) -> list[str]:
    """Split a name into its most probable sequence of words.

    An unseen word is ten times less likely with each letter (Norvig, 2009). Ties go to the longer last word.
    """

    def cost(word: str) -> float:
        return log(total) - (
            log(counts[word]) if word in counts else -len(word) * log(10)
        )

    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(
            min((best[start][0] + cost(name[start:end]), start) for start in range(end))
        )
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def segment_names(names: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Segment each distinct ``name`` into ``words`` using ``word_counts(word, count)``.

    The counts of each name's substrings are looked up through a join, so the vocabulary can be of any size.
    """
    counts = (
        word_counts.filter("count > 0")
        .groupBy(lower("word").alias("word"))
        .agg(F.sum("count").alias("count"))
    )
    counts = materialize(counts, "unigrams")
    total = (counts.agg(F.sum("count")).first()[0] or 0) + 2
    names = materialize(names.select("name").distinct(), "names")
    substrings = (
        names.selectExpr("name", "explode(sequence(1, length(name))) AS start")
        .selectExpr(
            "*",
            f"explode(sequence(1, least({MAX_WORD_LENGTH}, length(name) - start + 1))) AS length",
        )
        .selectExpr("name", "substring(name, start, length) AS word")
    )
    matches = join_lookup(substrings, counts, ["word"], salt_by=["name"]).groupBy(
        "name"
    )
    matches = matches.agg(collect_set(struct("word", "count")).alias("known"))

    def segment_batch(name_batch: pa.Array, match_batch: pa.Array) -> pa.Array:
        lookups = (
            {entry["word"]: entry["count"] for entry in entries or ()}
            for entries in match_batch.to_pylist()
        )
        words = [
            segment_name(name, lookup, total)
            for name, lookup in zip(name_batch.to_pylist(), lookups, strict=True)
        ]
        return pa.array(words, pa.list_(pa.string()))

    words = arrow_udf(segment_batch, "array<string>")("name", "known")
    return materialize(
        names.join(matches, "name", "left").select("name", words.alias("words")),
        "name-words",
    )


def tokenize_urls(pages: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Return a unique ``row``, ``page_id``, ``host``, ``path`` and ``tokens`` for each row of ``pages(page_id, url)``.

    The host runs from the first ``://`` to a ``/``, ``?`` or ``#``, with A-Z lowercased, and the path from there to
    a ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. The tokens are the segmented runs of letters
    of both, in order, as ``host:word`` and ``path:word``. The path is URL-decoded for tokenization only.
    """
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    parts = (
        translate(host, ascii_uppercase, ascii_lowercase).alias("host"),
        path.alias("path"),
    )
    urls = materialize(
        pages.select(monotonically_increasing_id().alias("row"), "page_id", *parts),
        "urls",
    )
    text_by_part = create_map(
        lit("host"), "host", lit("path"), coalesce(try_url_decode("path"), "path")
    )
    letter_runs = regexp_extract_all(
        lower("text"), lit(rf"[\p{{L}}\p{{M}}]{{1,{MAX_NAME_LENGTH}}}"), 0
    )
    names = urls.select("row", explode(text_by_part).alias("part", "text"))
    names = names.select("row", "part", posexplode(letter_runs).alias("place", "name"))
    segmented = join_lookup(
        names, segment_names(names, word_counts), ["name"], salt_by=["row"]
    )
    prefixed = expr(
        "struct(part, place, transform(words, word -> concat(part, ':', word)) AS tokens)"
    )
    tokens = segmented.groupBy("row").agg(
        flatten(sort_array(collect_list(prefixed))["tokens"]).alias("tokens")
    )
    return materialize(
        urls.join(tokens, "row", "left").withColumn(
            "tokens", coalesce("tokens", array())
        ),
        "tokens",
    )
