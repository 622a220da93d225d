"""DuckDB SQL reference implementations of the ``collection`` queries."""

from __future__ import annotations

from marketsignals.plans.sql_fragments import in_study_period, parse_utc_timestamp

_FLAT_FIELDS = (
    "snippet",
    "web_url",
    "pub_date",
    "desk",
    "section_name",
    "type_of_material",
    "document_type",
    "uri",
)


def _json_string(path: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{path}') = 'VARCHAR' THEN json_extract_string(doc, '$.{path}') END"


_RESPONSES = """
SELECT *,
       CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS document,
       json_type(document, '$.response.docs') AS docs_type,
       CASE WHEN docs_type = 'ARRAY' THEN json_array_length(document, '$.response.docs') ELSE 0 END::INTEGER AS docs,
       response_id = max(response_id) OVER page AS is_final,
       count(*) OVER page AS attempts
FROM api_responses
WINDOW page AS (PARTITION BY query_id, month_start, page_no)
"""

SEARCH_WINDOWS = """
SELECT query_id, month::DATE AS month_start, symbol, query_text, last_day(month) AS month_end,
       strftime(month, '%Y-%m') AS month_bucket, strftime(month, '%Y%m%d') AS begin_date,
       strftime(last_day(month), '%Y%m%d') AS end_date
FROM (SELECT *, unnest(generate_series(DATE '2023-01-01', DATE '2024-01-01', INTERVAL 1 MONTH)) AS month
      FROM search_queries)
"""

SEARCH_DOCS = f"""
WITH items AS (
    SELECT *, unnest(range(docs))::INTEGER AS item_no, unnest(json_extract(document, '$.response.docs[*]')) AS doc
    FROM ({_RESPONSES}) WHERE docs > 0)
SELECT response_id, item_no, query_id, strftime(month_start, '%Y-%m') AS month_bucket, page_no,
       {_json_string("headline.main")} AS headline,
       {", ".join(f"{_json_string(name)} AS {name}" for name in _FLAT_FIELDS)}
FROM items
"""

SEARCH_CHAIN_STOPS = f"""
WITH walk AS (
    SELECT *, unnest(range(11)) AS page_no FROM (SELECT DISTINCT query_id, month_start FROM api_responses)),
pages AS (
    SELECT query_id, month_start, page_no, docs,
           CASE WHEN page_no = 10 THEN 'page_limit'
                WHEN response_id IS NULL THEN 'absent'
                WHEN http_status = 429 THEN 'rate_limited'
                WHEN http_status <> 200 THEN 'failed'
                WHEN document IS NULL OR docs_type NOT IN ('NULL', 'ARRAY') THEN 'malformed'
                WHEN docs = 0 THEN 'exhausted' END AS reason
    FROM walk LEFT JOIN (FROM ({_RESPONSES}) WHERE is_final) USING (query_id, month_start, page_no)),
stops AS (
    SELECT query_id, month_start, min(page_no)::INTEGER AS good_pages, arg_min(reason, page_no) AS stop_reason
    FROM pages WHERE reason IS NOT NULL GROUP BY ALL)
SELECT query_id, month_start, good_pages,
       sum(CASE WHEN page_no < good_pages THEN docs ELSE 0 END)::BIGINT AS docs_received, stop_reason
FROM stops JOIN pages USING (query_id, month_start) GROUP BY ALL
"""

SEARCH_COVERAGE = f"""
WITH pages AS (FROM ({_RESPONSES}) WHERE is_final),
reported AS (
    SELECT query_id, month_start,
           CASE WHEN coalesce(json_extract(document, '$.response.meta')::VARCHAR, 'null') IN ('null', '{{}}')
                THEN json_extract(document, '$.response.metadata.hits')
                ELSE json_extract(document, '$.response.meta.hits') END AS hits
    FROM pages WHERE page_no = 0)
SELECT query_id, month_start, page_no, attempts, http_status, docs AS docs_received,
       CASE WHEN json_type(hits) IN ('BIGINT', 'UBIGINT') THEN hits::BIGINT END AS hits
FROM pages LEFT JOIN reported USING (query_id, month_start)
"""

UNFINISHED_SEARCHES = f"""
WITH searches AS (
    SELECT query_id, month_start, symbol, query_text, coalesce(good_pages, 0) AS next_page,
           coalesce(stop_reason, 'not_started') AS reason
    FROM ({SEARCH_WINDOWS}) LEFT JOIN ({SEARCH_CHAIN_STOPS}) USING (query_id, month_start))
SELECT s.*, count(r.response_id) AS earlier_attempts
FROM searches s
LEFT JOIN api_responses r ON r.query_id = s.query_id AND r.month_start = s.month_start AND r.page_no = s.next_page
WHERE reason NOT IN ('exhausted', 'page_limit') GROUP BY ALL
"""

API_ARTICLES = f"""
WITH docs AS (
    SELECT d.* REPLACE ({parse_utc_timestamp("pub_date")} AS pub_date), symbol, query_text
    FROM ({SEARCH_DOCS}) d
    JOIN ({_RESPONSES}) r USING (response_id, query_id, page_no)
    JOIN ({SEARCH_CHAIN_STOPS}) USING (query_id, month_start)
    JOIN search_queries USING (query_id)
    WHERE is_final AND page_no >= 0 AND page_no < good_pages)
SELECT symbol, web_url, query_text, headline, snippet, pub_date, desk, section_name, type_of_material,
       document_type, uri, month_bucket
FROM docs WHERE headline IS NOT NULL AND web_url IS NOT NULL AND pub_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, web_url ORDER BY query_id, month_bucket, page_no, item_no) = 1
"""

ARCHIVE_MATCHES = f"""
WITH archive AS (
    SELECT *, {parse_utc_timestamp("pub_date")} AS published_at FROM api_feed
    WHERE type_of_material IN ('News', 'Article') AND desk IN ('Business', 'SundayBusiness', 'Technology')),
searches AS (SELECT query_id, lower(replace(query_text, '"', '')) AS phrase FROM search_queries),
matches AS (
    SELECT query_id, strftime(published_at, '%Y-%m') AS month, ingest_seq, published_at, web_url,
           row_number() OVER (PARTITION BY query_id, month ORDER BY published_at, ingest_seq)::INTEGER AS match_no
    FROM archive JOIN searches ON contains(lower(headline), phrase) OR contains(lower(snippet), phrase)
    WHERE phrase <> '' AND {in_study_period("published_at")})
SELECT query_id, month AS month_bucket, match_no, (match_no - 1) // 10 AS page_no, ingest_seq, published_at, web_url
FROM matches WHERE match_no <= 100
"""
