"""Keyword tagging. Keywords are matched as literal, case-insensitive substrings, including inside longer words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline_outer,
    lit,
    lower,
    posexplode,
    regexp_like,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
)

from marketsignals.operators.phrases import find_phrases
from marketsignals.operators.rows import with_columns_evaluated_once
from marketsignals.operators.skew import (
    join_lookup,
    split_crowded,
    repartition_small_input,
)
from marketsignals.sources.scratch import materialize

MAX_SHORT_LIST_SIZE = 100

_WORD_CHARACTER = r"[\p{L}\p{N}_]"


def _keyword_phrases(keywords: DataFrame) -> DataFrame:
    return keywords.filter(col("keyword") != "").select(
        "symbol", "topic", lower("keyword").alias("phrase")
    )


def _match_short_lists(
    articles: DataFrame, text: Column, phrases: DataFrame
) -> DataFrame:
    """Join each symbol's keyword array to its articles and filter it to the keywords found in the text.

    The text column is derived after the join to avoid shuffling the same content twice.
    """
    keyword_lists = phrases.groupBy("symbol").agg(
        collect_set(struct("topic", "phrase")).alias("matches")
    )
    joined = join_lookup(
        articles, keyword_lists, ["symbol"], "left", salt_by=articles.columns
    )
    lowercased = joined.withColumn("text_for_nlp", text).withColumn(
        "_text", lower("text_for_nlp")
    )
    matches = expr("filter(matches, keyword -> contains(_text, keyword.phrase))")
    return lowercased.withColumn("matches", matches).drop("_text")


def _match_long_lists(
    articles: DataFrame, text: Column, phrases: DataFrame
) -> DataFrame:
    """Scan each distinct text once for all keywords, then join the matches back to the articles."""
    text_key = ["symbol", "_digest"]
    texts = articles.withColumn("text_for_nlp", text)
    texts = materialize(texts.withColumn("_digest", sha2("text_for_nlp", 256)), "texts")
    phrase_matches = find_phrases(
        texts.select(*text_key, lower("text_for_nlp").alias("_text")).distinct(),
        ["_text"],
        phrases,
    )
    symbol_matches = join_lookup(
        phrase_matches, phrases, ["symbol", "phrase"], salt_by=["_digest"]
    )
    matches = symbol_matches.groupBy(*text_key).agg(
        collect_set(struct("topic", "phrase")).alias("matches")
    )
    # Salt by row index in the materialized table, since nothing else distinguishes duplicate texts.
    indexed = texts.withColumn("_place", col("_metadata.row_index"))
    joined = join_lookup(
        indexed, materialize(matches, "matches"), text_key, "left", salt_by=["_place"]
    )
    return joined.drop("_digest", "_place")


def _with_symbol_matches(
    articles: DataFrame, text: Column, keywords: DataFrame, max_short_list_size: int
) -> DataFrame:
    """Add ``matches``: the topic and phrase of each keyword for the article's symbol that occurs in its text."""
    short_lists, long_lists = split_crowded(
        _keyword_phrases(keywords), ["symbol"], max_short_list_size
    )
    if long_lists is None:
        return _match_short_lists(articles, text, short_lists)
    long_list_symbols = long_lists.select(
        "symbol", lit(True).alias("_is_long")
    ).distinct()
    flagged = join_lookup(
        articles, long_list_symbols, ["symbol"], "left", salt_by=articles.columns
    )
    short_list_matches = _match_short_lists(
        flagged.filter("_is_long IS NULL"), text, short_lists
    )
    return short_list_matches.unionByName(
        _match_long_lists(flagged.filter("_is_long"), text, long_lists)
    ).drop("_is_long")


def tag_topics(
    articles: DataFrame,
    keywords: DataFrame,
    max_short_list_size: int = MAX_SHORT_LIST_SIZE,
    text: Column | None = None,
) -> DataFrame:
    """Add ``topics``: the sorted topics for the article's symbol that have a keyword match in ``text_for_nlp``.

    If the articles do not have that column yet, pass the expression that derives it as ``text``.
    """
    matched = _with_symbol_matches(
        articles,
        col("text_for_nlp") if text is None else text,
        keywords,
        max_short_list_size,
    )
    topics = expr("coalesce(sort_array(array_distinct(matches.topic)), array())")
    return with_columns_evaluated_once(matched, topics=topics).drop("matches")


def audit_keywords(articles: DataFrame, keywords: DataFrame) -> DataFrame:
    """Compute match counts for each lowercased keyword over its symbol's articles.

    ``inside_word_only`` counts articles with only partial-word matches, such as 'model y' in 'model year'.
    ``only_keyword`` counts articles that match no other keyword and would drop out of the corpus without it.
    """
    matched = _with_symbol_matches(
        repartition_small_input(articles),
        col("text_for_nlp"),
        keywords,
        MAX_SHORT_LIST_SIZE,
    )
    escaped_phrase = regexp_replace("phrase", r"\p{Punct}", r"\\$0")
    whole_word_pattern = concat(
        lit(f"(?<!{_WORD_CHARACTER})"), escaped_phrase, lit(f"(?!{_WORD_CHARACTER})")
    )
    counts = (
        with_columns_evaluated_once(
            matched,
            text=lower("text_for_nlp"),
            is_alone=size(array_distinct("matches.phrase")) == 1,
        )
        .select("article_id", "symbol", "text", "is_alone", inline_outer("matches"))
        .withColumn("whole", regexp_like("text", whole_word_pattern))
        .drop("text")
        .distinct()
        .groupBy("symbol", "topic", "phrase")
        .agg(
            count("*").alias("articles"),
            count_if(~col("whole")).alias("inside_word_only"),
            count_if("is_alone").alias("only_keyword"),
        )
    )
    all_phrases = _keyword_phrases(keywords).distinct()
    return (
        all_phrases.join(counts, all_phrases.columns, "left")
        .fillna(0)
        .withColumnRenamed("phrase", "keyword")
    )


def _find_mentions(articles: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return at least one row per article and matching keyword, using the keywords of all symbols."""
    phrases = (
        _keyword_phrases(keywords)
        .withColumnRenamed("symbol", "tagged_symbol")
        .distinct()
    )
    texts = repartition_small_input(articles).select(
        "article_id", "symbol", lower("text_for_nlp").alias("text")
    )
    phrase_matches = find_phrases(texts, ["text"], phrases)
    return join_lookup(phrase_matches, phrases, ["phrase"], salt_by=["article_id"])


def tag_all_symbols(articles: DataFrame, keywords: DataFrame) -> DataFrame:
    """Count distinct keyword matches per article, tagged symbol and topic, regardless of the article's own symbol."""
    is_own = (col("symbol") == col("tagged_symbol")).alias("is_own")
    return (
        _find_mentions(articles, keywords)
        .groupBy("article_id", "tagged_symbol", "topic", is_own)
        .agg(count_distinct("phrase").alias("keywords_matched"))
        .select("article_id", "tagged_symbol", "topic", "keywords_matched", "is_own")
    )


def count_co_mentions(articles: DataFrame, keywords: DataFrame) -> DataFrame:
    """Compute the shared article count and Jaccard similarity for each pair of co-mentioned symbols.

    Articles are pre-aggregated by the set of symbols they mention, so a heavily duplicated story
    generates its pairs only once. Only pairs that appear in the result are generated, and repartitioning
    spreads the pairs from a long symbol list across many tasks.
    """
    symbol_sets = (
        _find_mentions(articles, keywords)
        .groupBy("article_id")
        .agg(sort_array(collect_set("tagged_symbol")).alias("symbols"))
        .groupBy("symbols")
        .agg(count("*").alias("articles"))
    )
    exploded = materialize(symbol_sets, "symbol-sets").select(
        "*", posexplode("symbols").alias("place", "symbol")
    )
    pairs = (
        exploded.selectExpr(
            "symbol AS symbol_a",
            "slice(symbols, place + 2, size(symbols)) AS later",
            "articles",
        )
        .filter(size("later") > 0)
        .repartition("later")
        .select("symbol_a", explode("later").alias("symbol_b"), "articles")
        .groupBy("symbol_a", "symbol_b")
        .agg(F.sum("articles").alias("articles_both"))
    )
    totals = exploded.groupBy("symbol").agg(F.sum("articles"))
    for side in "ab":
        pairs = pairs.join(
            totals.toDF(f"symbol_{side}", f"articles_{side}"), f"symbol_{side}"
        )
    return pairs.selectExpr(
        "symbol_a",
        "symbol_b",
        "articles_both",
        "articles_a",
        "articles_b",
        "articles_both / (articles_a + articles_b - articles_both) AS overlap",
    )
