"""News collection queries over stored search responses, the article archive and crawled result pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketsignals.jobs import collect
from marketsignals.operators import archive, cards, search
from marketsignals.sources.scratch import scratch_path
from marketsignals.sources.tables import read_table, table_path, write_table


def plan_search_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly search windows for every query."""
    return search.build_monthly_searches(read_table(spark, data_dir, "search_queries"))


def flatten_search_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten successful responses into one raw row per document, including duplicates and malformed fields."""
    docs = search.flatten_search_json(
        search.parse_responses(read_table(spark, data_dir, "api_responses"))
    )
    return docs.select(
        "response_id",
        "item_no",
        "query_id",
        "month_bucket",
        "page_no",
        *search.DOC_FIELDS,
    )


def search_chain_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where and why pagination stopped for each query and month."""
    return search.summarize_pagination_stops(
        read_table(spark, data_dir, "api_responses")
    ).drop("stop_attempts")


def search_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each search's reported hit count with the number of documents received per page."""
    return search.compute_search_coverage(read_table(spark, data_dir, "api_responses"))


def resume_search_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the next request for each unfinished search and overwrite ``output`` with the result."""
    requests = search.find_unfinished_searches(
        read_table(spark, data_dir, "search_queries"),
        read_table(spark, data_dir, "api_responses"),
    )
    return write_table(requests, output or scratch_path(spark, "requests"))


def collect_api_articles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each symbol's cleaned, deduplicated articles from the stored responses and write the API feed."""
    responses_path = table_path(data_dir, "api_responses")
    queries_path = table_path(data_dir, "search_queries")
    return collect.collect_api_articles(
        spark, responses_path, queries_path, output or scratch_path(spark, "api-feed")
    ).rows


def search_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all keyword searches on the stored API articles: up to ten pages of ten results per month, oldest first."""
    articles = read_table(spark, data_dir, "api_feed")
    queries = read_table(spark, data_dir, "search_queries")
    return archive.search_archive(articles, queries)


def extract_result_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the URL, title, summary and date text of every card on the stored result pages."""
    result_cards = cards.extract_result_cards(read_table(spark, data_dir, "web_pages"))
    return result_cards.select(*cards.CARD_ORDER, "symbol", *cards.CARD_FIELDS)


def crawl_page_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the result cards and new URLs on each crawled page."""
    return cards.compute_page_stats(read_table(spark, data_dir, "web_pages"))


def collect_web_articles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each symbol's cleaned, deduplicated articles from the stored result pages and write the web feed."""
    pages_path = table_path(data_dir, "web_pages")
    return collect.collect_web_articles(
        spark, pages_path, output or scratch_path(spark, "web-feed")
    ).rows
