"""Request planning, response parsing and pagination audits for stored article search API responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    explode,
    expr,
    inline,
    last_day,
    lit,
    max_by,
    posexplode_outer,
    sequence,
    struct,
    when,
    zeroifnull,
)

from marketsignals.functions.json import (
    is_valid_json,
    json_field,
    json_integer,
    json_string,
    with_parsed_json,
)
from marketsignals.functions.text import strip_text
from marketsignals.functions.times import month_label, parse_timestamp
from marketsignals.operators.paging import (
    truncate_page_chain,
    is_page_reachable,
    is_in_page_range,
)
from marketsignals.operators.rows import (
    with_columns_evaluated_once,
    keep_first_per_group,
)
from marketsignals.operators.skew import join_lookup, repartition_small_input
from marketsignals.settings import STUDY_PERIOD, Period

MAX_PAGES = 10
SEARCH_KEYS = ("query_id", "month_start")
PAGE_KEYS = (*SEARCH_KEYS, "page_no")

FACET_FIELDS = ("desk", "section_name", "type_of_material", "document_type", "uri")
_FLAT_FIELDS = ("snippet", "web_url", "pub_date", *FACET_FIELDS)
DOC_FIELDS = ("headline", *_FLAT_FIELDS)

# The schema of response.docs. Leaf fields stay variants so that numbers and objects are not coerced to strings.
DOCS_SCHEMA = f"array<struct<headline: struct<main: variant>, {', '.join(f'{f}: variant' for f in _FLAT_FIELDS)}>>"

_HTTP_OK = 200
_HTTP_TOO_MANY_REQUESTS = 429
_VERDICT_SQL = f"""CASE
    WHEN http_status = {_HTTP_TOO_MANY_REQUESTS} THEN 'rate_limited'
    WHEN http_status != {_HTTP_OK} THEN 'failed'
    WHEN NOT is_json THEN 'malformed'
    WHEN doc_count > 0 THEN 'ok'
    WHEN doc_count = 0 OR raw_docs IS NULL OR is_variant_null(raw_docs) THEN 'exhausted'
    ELSE 'malformed' END"""
_REPORTED_HITS_SQL = (
    "IF(meta IS NULL OR to_json(meta) IN ('null', '{}'), metadata_hits, meta_hits)"
)


def build_monthly_searches(
    queries: DataFrame, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Build one search per query and calendar month, with the start and end dates formatted for the API."""
    months = sequence(
        lit(period.months[0]), lit(period.months[-1]), expr("INTERVAL 1 MONTH")
    )
    return queries.select(
        "query_id", explode(months).alias("month_start"), "symbol", "query_text"
    ).withColumns(
        {
            "month_end": last_day("month_start"),
            "month_bucket": month_label("month_start"),
            "begin_date": date_format("month_start", "yyyyMMdd"),
            "end_date": date_format(last_day("month_start"), "yyyyMMdd"),
        }
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response body once, adding ``is_json``, ``docs``, ``doc_count``, ``hits`` and ``verdict``.

    ``verdict`` is ``ok`` for a page with documents, otherwise the reason pagination stops there:
    ``rate_limited``, ``failed``, ``malformed`` or ``exhausted``. Invalid bodies never fail the job.
    """
    paths = {
        "raw_docs": "docs",
        "meta": "meta",
        "meta_hits": "meta.hits",
        "metadata_hits": "metadata.hits",
    }
    fields = {
        "is_json": is_valid_json("document"),
        "docs": json_field("document", "response.docs", DOCS_SCHEMA),
        "doc_count": array_size(
            json_field("document", "response.docs", "array<variant>")
        ),
        **{
            name: json_field("document", f"response.{path}")
            for name, path in paths.items()
        },
    }
    derived_cols = {
        "doc_count": zeroifnull("doc_count"),
        "hits": json_integer(_REPORTED_HITS_SQL),
        "verdict": expr(_VERDICT_SQL),
    }
    parsed = with_parsed_json(
        repartition_small_input(responses),
        when(col("http_status") == _HTTP_OK, col("body")),
    )
    return parsed.withColumns(fields).withColumns(derived_cols).drop("document", *paths)


def flatten_search_json(parsed: DataFrame) -> DataFrame:
    """Explode ``parse_responses`` output to one row per document, with ``item_no``, ``month_bucket`` and its fields."""
    items = parsed.select("*", posexplode_outer("docs").alias("item_no", "doc")).filter(
        "item_no IS NOT NULL"
    )
    paths = {"headline": "doc.headline.main"} | {
        name: f"doc.{name}" for name in _FLAT_FIELDS
    }
    string_cols = {name: json_string(path) for name, path in paths.items()}
    return items.withColumns(
        {"month_bucket": month_label("month_start"), **string_cols}
    ).drop("docs", "doc")


def with_query(df: DataFrame, queries: DataFrame) -> DataFrame:
    """Join each response to its query's symbol and text, dropping rows with an unknown ``query_id``."""
    return join_lookup(
        df,
        queries.select("query_id", "symbol", "query_text"),
        ["query_id"],
        salt_by=["response_id"],
    )


def extract_reachable_docs(
    responses: DataFrame, queries: DataFrame, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Return the documents reachable by paginating through each search, using each page's latest attempt.

    Bodies are parsed in the scan stage. A single aggregation by search drops earlier attempts map-side, and
    the pagination stop check reuses its shuffle.
    """
    page_numbers = range(max_pages)
    parsed = parse_responses(responses.filter(is_in_page_range(page_numbers)))
    page_sql = "struct(page_no, response_id, doc_count, docs)"
    latest = array(
        *(
            expr(f"max_by({page_sql}, response_id) FILTER (WHERE page_no = {n})")
            for n in page_numbers
        )
    )
    latest_attempts = (
        parsed.groupBy(*SEARCH_KEYS)
        .agg(latest.alias("pages"))
        .select(*SEARCH_KEYS, inline("pages"))
    )
    pages = truncate_page_chain(
        latest_attempts, SEARCH_KEYS, col("doc_count") > 0, page_numbers
    )
    docs = flatten_search_json(with_query(pages, queries))
    return docs.select(
        "symbol", "query_text", *PAGE_KEYS, "item_no", "month_bucket", *DOC_FIELDS
    )


def filter_valid_docs(docs: DataFrame, time_formats: Sequence[str] = ()) -> DataFrame:
    """Keep documents with a headline, a URL and a parseable timestamp, which is added as ``published_at``."""
    stripped = with_columns_evaluated_once(docs, published_at=strip_text("pub_date"))
    parsed = with_columns_evaluated_once(
        stripped, published_at=parse_timestamp("published_at", time_formats)
    )
    return parsed.dropna(subset=["headline", "web_url", "published_at"])


def clean_api_articles(docs: DataFrame, time_formats: Sequence[str] = ()) -> DataFrame:
    """Deduplicate valid ``extract_reachable_docs`` rows by symbol and URL, keeping the first search's result.

    Invalid documents are filtered out first, so a valid duplicate of an invalid document is kept.
    """
    articles = keep_first_per_group(
        filter_valid_docs(docs, time_formats),
        ["symbol", "web_url"],
        [*PAGE_KEYS, "item_no"],
    )
    pub_date = col("published_at").alias("pub_date")
    return articles.select(
        "symbol",
        "web_url",
        "query_text",
        "headline",
        "snippet",
        pub_date,
        *FACET_FIELDS,
        "month_bucket",
    )


def _summarize_page_attempts(responses: DataFrame) -> DataFrame:
    """Return one narrow row per page with its attempt count and the outcome of the latest attempt."""
    outcome = struct("http_status", "verdict", "doc_count", "hits")
    return (
        parse_responses(responses)
        .groupBy(*PAGE_KEYS)
        .agg(count("*").alias("attempts"), max_by(outcome, "response_id").alias("last"))
        .select(*PAGE_KEYS, "attempts", "last.*")
    )


def compute_search_coverage(responses: DataFrame) -> DataFrame:
    """Return each page's document count alongside the total hits reported by the search's first page."""
    hits = F.max(when(col("page_no") == 0, col("hits"))).over(
        Window.partitionBy(*SEARCH_KEYS)
    )
    return _summarize_page_attempts(responses).select(
        *PAGE_KEYS,
        "attempts",
        "http_status",
        col("doc_count").alias("docs_received"),
        hits.alias("hits"),
    )


def summarize_pagination_stops(
    responses: DataFrame, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Return each search's successful page and document counts, stop reason, and attempts on the stopping page."""
    page_numbers = range(max_pages)
    # Out-of-range pages are grouped under a null page number so that their search still appears in the report.
    pages = _summarize_page_attempts(
        responses.withColumn(
            "page_no", when(is_in_page_range(page_numbers), col("page_no"))
        )
    )
    is_ok = col("verdict") == "ok"
    is_good_page = col("reached") & is_ok
    is_stop_page = col("reached") & ~is_ok
    fallback_reason = when(count_if(is_good_page) == max_pages, "page_limit").otherwise(
        "absent"
    )
    return (
        pages.withColumn("reached", is_page_reachable(SEARCH_KEYS, is_ok, page_numbers))
        .groupBy(*SEARCH_KEYS)
        .agg(
            count_if(is_good_page).cast("int").alias("good_pages"),
            F.sum(when(is_good_page, col("doc_count")).otherwise(0)).alias(
                "docs_received"
            ),
            coalesce(F.max(when(is_stop_page, col("verdict"))), fallback_reason).alias(
                "stop_reason"
            ),
            F.sum(when(is_stop_page, col("attempts")).otherwise(0)).alias(
                "stop_attempts"
            ),
        )
    )


def find_unfinished_searches(
    queries: DataFrame,
    responses: DataFrame,
    period: Period = STUDY_PERIOD,
    max_pages: int = MAX_PAGES,
) -> DataFrame:
    """Return the next request for each planned search that has neither run out of results nor hit the page limit."""
    searches = build_monthly_searches(queries, period).join(
        summarize_pagination_stops(responses, max_pages), list(SEARCH_KEYS), "left"
    )
    return searches.select(
        *SEARCH_KEYS,
        "symbol",
        "query_text",
        coalesce("good_pages", lit(0)).alias("next_page"),
        coalesce("stop_reason", lit("not_started")).alias("reason"),
        coalesce("stop_attempts", lit(0)).alias("earlier_attempts"),
    ).filter(~col("reason").isin("exhausted", "page_limit"))
