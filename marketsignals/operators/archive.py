"""Run keyword searches against a stored article archive instead of the search service."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit, lower, replace

from marketsignals.functions.times import month_label
from marketsignals.operators.feeds import with_published_at
from marketsignals.operators.phrases import find_phrases
from marketsignals.operators.rows import top_n_per_group
from marketsignals.operators.search import MAX_PAGES
from marketsignals.operators.skew import join_lookup, repartition_small_input
from marketsignals.settings import STUDY_PERIOD, Period

PAGE_SIZE = 10

# The publisher's facet values that count as business news.
BUSINESS_NEWS = {
    "type_of_material": ("News", "Article"),
    "desk": ("Business", "SundayBusiness", "Technology"),
}


def filter_facets(
    archive: DataFrame, facets: Mapping[str, Sequence[str]] = BUSINESS_NEWS
) -> DataFrame:
    """Keep the rows that have one of the listed values in every facet."""
    for facet, values in facets.items():
        archive = archive.filter(col(facet).isin(*values))
    return archive


def search_archive(
    archive: DataFrame,
    queries: DataFrame,
    period: Period = STUDY_PERIOD,
    facets: Mapping[str, Sequence[str]] = BUSINESS_NEWS,
    page_size: int = PAGE_SIZE,
    max_pages: int = MAX_PAGES,
) -> DataFrame:
    """Return the oldest articles whose headline or snippet contains the query text, paginated per query and month.

    Matching ignores case and double quotes. Queries with the same text are evaluated once.
    """
    phrase = lower(replace("query_text", lit('"'), lit("")))
    query_phrases = queries.select("query_id", phrase.alias("phrase"))
    articles = (
        with_published_at(
            repartition_small_input(filter_facets(archive, facets)), "pub_date"
        )
        .filter(period.contains("published_at"))
        .selectExpr(
            "ingest_seq",
            "published_at",
            "web_url",
            "lower(headline) AS headline",
            "lower(snippet) AS snippet",
        )
    )
    matches = find_phrases(articles, ["headline", "snippet"], query_phrases)
    oldest = top_n_per_group(
        matches.withColumn("month_bucket", month_label("published_at")),
        ["phrase", "month_bucket"],
        ["published_at", "ingest_seq"],
        page_size * max_pages,
        "match_no",
    )
    page_no = floor((col("match_no") - 1) / page_size).cast("int").alias("page_no")
    # Many queries may share one phrase, so repartition its matches before the join fans them out.
    repartitioned = oldest.repartition(
        archive.sparkSession.sparkContext.defaultParallelism, "phrase", "ingest_seq"
    )
    return join_lookup(
        repartitioned, query_phrases, ["phrase"], salt_by=["ingest_seq"]
    ).select(
        "query_id",
        "month_bucket",
        "match_no",
        page_no,
        "ingest_seq",
        "published_at",
        "web_url",
    )
