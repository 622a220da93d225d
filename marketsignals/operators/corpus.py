"""Build each symbol's news corpus from standardized feed rows, and report on dropped rows.

Rule order affects the result: drop incomplete rows, deduplicate by URL, deduplicate by title and
timestamp, and only then filter by period and topic. Every shuffle is keyed by URL or title as well
as by symbol, so a high-volume symbol is spread across all tasks.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from marketsignals.functions.text import article_text
from marketsignals.functions.times import floor_day, month_label
from marketsignals.operators.feeds import INGEST_ORDER
from marketsignals.operators.keywords import tag_topics
from marketsignals.operators.rows import (
    explode_variants,
    keep_first_per_group,
    top_n_per_group,
)
from marketsignals.operators.skew import (
    join_lookup,
    repartition_small_input,
    with_group_aggregates,
)
from marketsignals.settings import STUDY_PERIOD, Period
from marketsignals.sources.scratch import materialize

LINK_KEYS = ("symbol", "url")
STORY_KEYS = ("symbol", "title", "published_at")

TOPICS = ("company", "leader")
CORPUS_COLUMNS = (
    *LINK_KEYS,
    "published_at",
    "title",
    "summary",
    "source",
    "text_for_nlp",
)
STAGES = (
    "loaded",
    "complete",
    "distinct_url",
    "distinct_title_time",
    "in_period",
    "on_topic",
)


def incomplete_reason() -> Column:
    """Return why a row is incomplete (``no_time``, ``no_title`` or ``no_url``), or null if it is complete."""
    return (
        when(col("published_at").isNull(), "no_time")
        .when(col("title") == "", "no_title")
        .when(col("url") == "", "no_url")
    )


def topic_flag_names(topics: Sequence[str] = TOPICS) -> dict[str, str]:
    """Map each topic to its flag column name, such as ``is_company_related``."""
    flags = {
        topic: f"is_{re.sub(r'[^0-9a-z]+', '_', topic.lower())}_related"
        for topic in topics
    }
    if not flags or len(set(flags.values())) < len(flags):
        raise ValueError(
            f"expected topics that differ in their ASCII letters or digits, got {list(topics)}"
        )
    return flags


def is_on_topic(topics: Sequence[str] = TOPICS) -> Column:
    """Return whether any flag added by ``flag_topics`` is set."""
    return greatest(lit(0), *topic_flag_names(topics).values()) == 1


def drop_incomplete(articles: DataFrame) -> DataFrame:
    """Drop rows that are missing a timestamp, title or URL."""
    return articles.filter(incomplete_reason().isNull())


def dedup_by_url(
    articles: DataFrame, order_by: Sequence[str] = INGEST_ORDER
) -> DataFrame:
    """Deduplicate by symbol and exact URL, keeping the first row."""
    return keep_first_per_group(articles, LINK_KEYS, order_by)


def dedup_by_title_time(
    articles: DataFrame, order_by: Sequence[str] = INGEST_ORDER
) -> DataFrame:
    """Deduplicate by symbol, exact title and full timestamp, keeping the first row."""
    return keep_first_per_group(articles, STORY_KEYS, order_by)


def flag_topics(
    articles: DataFrame, keywords: DataFrame, topics: Sequence[str] = TOPICS
) -> DataFrame:
    """Add ``text_for_nlp`` and a 0/1 flag per topic, using the keywords for the article's symbol."""
    tagged = tag_topics(articles, keywords, text=article_text("title", "summary"))
    flags = {
        flag: array_contains("topics", topic).cast("int")
        for topic, flag in topic_flag_names(topics).items()
    }
    return tagged.withColumns(flags).drop("topics")


def select_corpus_candidates(
    articles: DataFrame, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return the complete, deduplicated articles in the period, before topic filtering."""
    return dedup_by_title_time(dedup_by_url(drop_incomplete(articles))).filter(
        period.contains("published_at")
    )


def filter_on_topic(
    candidates: DataFrame, keywords: DataFrame, topics: Sequence[str] = TOPICS
) -> DataFrame:
    """Add topic flags and keep articles that match one of their symbol's keywords for any of ``topics``."""
    return flag_topics(candidates, keywords, topics).filter(is_on_topic(topics))


def build_corpus(
    articles: DataFrame, keywords: DataFrame, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Build the corpus from the ``select_corpus_candidates`` rows that match a keyword for their symbol."""
    return filter_on_topic(select_corpus_candidates(articles, period), keywords)


def flag_every_topic(candidates: DataFrame, keywords: DataFrame) -> DataFrame:
    """Filter like ``filter_on_topic`` using all of each symbol's topics, with 0/1 flags in a ``flags`` map."""
    tagged = tag_topics(
        candidates, keywords, text=article_text("title", "summary")
    ).filter(size("topics") > 0)
    symbol_topics = keywords.groupBy("symbol").agg(
        sort_array(collect_set("topic")).alias("listed")
    )
    flags = "map_from_arrays(listed, transform(listed, topic -> int(array_contains(topics, topic)))) AS flags"
    return join_lookup(tagged, symbol_topics, ["symbol"], salt_by=["url"]).selectExpr(
        *CORPUS_COLUMNS, flags
    )


def _mark_duplicates(df: DataFrame, keys: Sequence[str], outcome: str) -> DataFrame:
    """Among rows with no outcome yet, set ``outcome`` and ``winner`` on all but the first row per key."""
    row_id = struct("source", "ingest_seq")
    is_pending = col("outcome").isNull()
    grouped = with_group_aggregates(
        df,
        keys,
        F.min(when(is_pending, row_id)).alias("first"),
        count_if(is_pending).alias("rivals"),
        salt_by=["ingest_seq"],
        having=col("rivals") > 1,
    )
    is_duplicate = is_pending & (col("first") != row_id)
    return grouped.withColumns(
        {
            "outcome": when(is_duplicate, outcome).otherwise(col("outcome")),
            "winner": when(is_duplicate, col("first")).otherwise(col("winner")),
        }
    ).drop("first", "rivals")


def label_row_outcomes(
    articles: DataFrame, keywords: DataFrame, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Label each feed row with the first rule that drops it, or ``kept``.

    Rows must have an ``ingest_seq``. Each duplicate also references the row that took precedence.
    """
    filter_reason = when(~period.contains("published_at"), "out_of_period").when(
        ~is_on_topic(), "off_topic"
    )
    df = flag_topics(repartition_small_input(articles), keywords).select(
        "source",
        "ingest_seq",
        "url",
        *STORY_KEYS,
        incomplete_reason().alias("outcome"),
        filter_reason.alias("if_distinct"),
    )
    df = materialize(df, "feed-rows").withColumn("winner", lit(None))
    df = materialize(
        _mark_duplicates(df, LINK_KEYS, "repeat_url").drop("url"), "feed-rows"
    )
    return _mark_duplicates(df, STORY_KEYS, "repeat_title_time").select(
        "source",
        "ingest_seq",
        "symbol",
        coalesce("outcome", "if_distinct", lit("kept")).alias("outcome"),
        col("winner.source").alias("winner_source"),
        col("winner.ingest_seq").alias("winner_seq"),
    )


def count_rows_by_stage(
    articles: DataFrame, keywords: DataFrame, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Count remaining and dropped rows per symbol at each stage of the corpus build, in a single pass.

    Each deduplicated row carries the number of input rows it represents. A symbol's incomplete rows
    are aggregated into one placeholder row with null article fields.
    """
    is_complete = incomplete_reason().isNull()
    by_url = articles.groupBy("symbol", when(is_complete, col("url"))).agg(
        F.min(when(is_complete, struct(*INGEST_ORDER, "title", "summary"))).alias(
            "first"
        ),
        count("*").alias("loaded"),
        count_if(is_complete).alias("complete"),
    )
    by_story = by_url.groupBy("symbol", "first.title", "first.published_at").agg(
        F.min("first")["summary"].alias("summary"),
        F.sum("loaded").alias("loaded"),
        F.sum("complete").alias("complete"),
        count("first").alias("distinct_url"),
    )
    in_period = period.contains("published_at")
    totals = (
        flag_topics(by_story, keywords)
        .groupBy("symbol")
        .agg(
            *(
                F.sum(stage).alias(stage)
                for stage in ("loaded", "complete", "distinct_url")
            ),
            count("title").alias("distinct_title_time"),
            count_if(in_period).alias("in_period"),
            count_if(in_period & is_on_topic()).alias("on_topic"),
        )
    )
    stages = (
        {
            "stage_no": lit(stage_no),
            "stage": lit(stage),
            "rows_left": col(stage),
            "rows_dropped": col(prev_stage) - col(stage),
        }
        for stage_no, (prev_stage, stage) in enumerate(
            zip((STAGES[0], *STAGES[:-1]), STAGES, strict=True), start=1
        )
    )
    return totals.select("symbol", explode_variants(stages))


def count_articles_by_source(corpus: DataFrame) -> DataFrame:
    """Count each symbol's articles per source and topic, and rank the sources by article count."""
    counts = corpus.groupBy("symbol", "source").agg(
        count("*").alias("articles"),
        *(
            F.sum(flag).alias(f"{topic}_articles")
            for topic, flag in topic_flag_names().items()
        ),
    )
    rank_window = Window.partitionBy("symbol").orderBy(desc("articles"), "source")
    return counts.withColumn("source_rank", row_number().over(rank_window))


def preview_corpus(corpus: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return the oldest ``num_rows`` articles for each symbol."""
    oldest = top_n_per_group(
        corpus, ["symbol"], ["published_at", *INGEST_ORDER], num_rows, "row_no"
    )
    return oldest.select(
        "symbol", "row_no", "published_at", "source", "title", "summary", "url"
    )


def compute_feed_overlap(articles: DataFrame) -> DataFrame:
    """Count, per symbol, each feed's distinct URLs and the URLs and stories present in both feeds."""
    match_keys = {
        "url": (col("url"), lit(None)),
        "title_time": (col("title"), col("published_at")),
        "title_day": (col("title"), floor_day("published_at")),
    }
    variants = (
        {"kind": lit(kind), "text": text, "time": time.cast("timestamp_ntz")}
        for kind, (text, time) in match_keys.items()
    )
    source_flags = (
        drop_incomplete(articles)
        .select("symbol", "source", explode_variants(variants))
        .groupBy("symbol", "kind", "text", "time")
        .agg(
            *(
                bool_or(col("source") == source).alias(source)
                for source in ("api", "web")
            )
        )
    )
    kind = col("kind")
    in_both = col("api") & col("web")
    return source_flags.groupBy("symbol").agg(
        *(
            count_if((kind == "url") & col(source)).alias(f"{source}_urls")
            for source in ("api", "web")
        ),
        *(
            count_if((kind == name) & in_both).alias(f"shared_{name}s")
            for name in match_keys
        ),
    )


def approx_distinct_urls(articles: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Count rows and estimate distinct URLs by source and month, with totals labelled ``all``.

    Each row is added to one HyperLogLog sketch, and the totals are unions of sketches. The default
    precision gives a standard error of 0.8%.
    """
    sketches = (
        articles.filter(col("published_at").isNotNull() & (col("url") != ""))
        .groupBy("source", month_label("published_at").alias("month_bucket"))
        .agg(
            count("*").alias("feed_rows"),
            hll_sketch_agg("url", precision_bits).alias("urls"),
        )
    )
    totals = sketches.cube("source", "month_bucket").agg(
        F.sum("feed_rows").alias("feed_rows"),
        hll_sketch_estimate(hll_union_agg("urls")).alias("distinct_urls"),
    )
    return totals.fillna("all", subset=["source", "month_bucket"])
