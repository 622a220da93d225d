"""DuckDB SQL reference implementations of the ``corpus`` queries."""

from __future__ import annotations

from marketsignals.plans.sql_fragments import (
    in_study_period,
    strip_whitespace,
    parse_utc_timestamp,
)

STANDARD_FEEDS = f"""
SELECT source, ingest_seq, symbol, {parse_utc_timestamp("time_text")} AS published_at,
       {strip_whitespace("title")} AS title, {strip_whitespace("summary")} AS summary, {strip_whitespace("url")} AS url
FROM (SELECT 'web' AS source, ingest_seq, symbol, date_text AS time_text, title, summary, url FROM web_feed
      UNION ALL
      SELECT 'api', ingest_seq, symbol, pub_date, headline, snippet, web_url FROM api_feed)
"""

_COMPLETE_ROWS = f"FROM ({STANDARD_FEEDS}) WHERE published_at IS NOT NULL AND title <> '' AND url <> ''"


def _topic_flag(topic: str) -> str:
    return f"""EXISTS (FROM topic_keywords k WHERE k.symbol = f.symbol AND topic = '{topic}' AND keyword <> ''
                       AND contains(lower(f.text_for_nlp), lower(keyword)))::INTEGER AS is_{topic}_related"""


JUDGED_FEED_ROWS = f"""
WITH flagged AS (
    SELECT *, {_topic_flag("company")}, {_topic_flag("leader")}
    FROM (SELECT *, {strip_whitespace("title || ' ' || summary")} AS text_for_nlp FROM ({STANDARD_FEEDS})) f),
by_url AS (
    SELECT *, {{'source': source, 'seq': ingest_seq}} AS place, min(place) OVER (PARTITION BY symbol, url) AS winner
    FROM ({_COMPLETE_ROWS})),
by_story AS (
    SELECT * REPLACE (min(place) OVER (PARTITION BY symbol, title, published_at) AS winner)
    FROM (FROM by_url WHERE winner = place))
SELECT f.*, nullif(coalesce(s.winner, u.winner), u.place) AS winner,
       CASE WHEN f.published_at IS NULL THEN 'no_time' WHEN f.title = '' THEN 'no_title' WHEN f.url = '' THEN 'no_url'
            WHEN u.winner <> u.place THEN 'repeat_url' WHEN s.winner <> s.place THEN 'repeat_title_time'
            WHEN NOT {in_study_period("f.published_at")} THEN 'out_of_period'
            WHEN is_company_related + is_leader_related = 0 THEN 'off_topic' ELSE 'kept' END AS outcome
FROM flagged f LEFT JOIN by_url u USING (source, ingest_seq) LEFT JOIN by_story s USING (source, ingest_seq)
"""

_KEPT_ROWS_SQL = f"FROM ({JUDGED_FEED_ROWS}) WHERE outcome = 'kept'"

FEED_ROW_OUTCOMES = f"""
SELECT source, ingest_seq, symbol, outcome, winner.source AS winner_source, winner.seq AS winner_seq
FROM ({JUDGED_FEED_ROWS})
"""

NEWS_CORPUS = f"""
SELECT symbol, url, published_at, title, summary, source, text_for_nlp, is_company_related, is_leader_related
FROM ({_KEPT_ROWS_SQL})
"""

CORPUS_STAGE_COUNTS = f"""
WITH stages AS (
    SELECT symbol, unnest(range(1, 7))::INTEGER AS stage_no,
           unnest(['loaded', 'complete', 'distinct_url', 'distinct_title_time', 'in_period', 'on_topic']) AS stage,
           CASE outcome WHEN 'repeat_url' THEN 3 WHEN 'repeat_title_time' THEN 4 WHEN 'out_of_period' THEN 5
                        WHEN 'off_topic' THEN 6 WHEN 'kept' THEN 7 ELSE 2 END AS dropped_at
    FROM ({JUDGED_FEED_ROWS}))
SELECT symbol, stage_no, stage, count(*) FILTER (dropped_at > stage_no) AS rows_left,
       count(*) FILTER (dropped_at = stage_no) AS rows_dropped
FROM stages GROUP BY ALL
"""

CORPUS_SOURCE_COUNTS = f"""
SELECT symbol, source, count(*) AS articles, sum(is_company_related)::BIGINT AS company_articles,
       sum(is_leader_related)::BIGINT AS leader_articles,
       row_number() OVER (PARTITION BY symbol ORDER BY count(*) DESC, source)::INTEGER AS source_rank
FROM ({_KEPT_ROWS_SQL}) GROUP BY symbol, source
"""

CORPUS_PREVIEW = f"""
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY published_at, source, ingest_seq)::INTEGER AS row_no,
       published_at, source, title, summary, url
FROM ({_KEPT_ROWS_SQL}) QUALIFY row_no <= 10
"""

FEED_OVERLAP = f"""
WITH marked AS (
    SELECT *, count(DISTINCT source) OVER (PARTITION BY symbol, url) = 2 AS same_url,
           count(DISTINCT source) OVER (PARTITION BY symbol, title, published_at) = 2 AS same_time,
           count(DISTINCT source) OVER (PARTITION BY symbol, title, published_at::DATE) = 2 AS same_day
    FROM ({_COMPLETE_ROWS}))
SELECT symbol, count(DISTINCT url) FILTER (source = 'api') AS api_urls,
       count(DISTINCT url) FILTER (source = 'web') AS web_urls, count(DISTINCT url) FILTER (same_url) AS shared_urls,
       count(DISTINCT (title, published_at)) FILTER (same_time) AS shared_title_times,
       count(DISTINCT (title, published_at::DATE)) FILTER (same_day) AS shared_title_days
FROM marked GROUP BY symbol
"""

STORY_GROUPS = f"""
WITH RECURSIVE complete AS ({_COMPLETE_ROWS}),
links AS (
    SELECT DISTINCT symbol, a.url, b.url AS other FROM complete a JOIN complete b USING (symbol, title, published_at)),
reachable AS (
    FROM links
    UNION
    SELECT r.symbol, r.url, l.other FROM reachable r JOIN links l ON l.symbol = r.symbol AND l.url = r.other),
labels AS (SELECT symbol, url, min(other) AS label FROM reachable GROUP BY ALL)
SELECT source, ingest_seq, symbol, first(source) OVER story AS first_source, first(ingest_seq) OVER story AS first_seq,
       count(*) OVER story AS group_rows, count(DISTINCT url) OVER story AS group_urls
FROM complete JOIN labels USING (symbol, url)
WINDOW story AS (
    PARTITION BY symbol, label ORDER BY source, ingest_seq ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""

EXACT_DISTINCT_URLS = f"""
SELECT coalesce(feed, 'all') AS source, coalesce(month, 'all') AS month_bucket, count(*) AS feed_rows,
       count(DISTINCT url) AS distinct_urls
FROM (SELECT source AS feed, strftime(published_at, '%Y-%m') AS month, url
      FROM ({STANDARD_FEEDS}) WHERE published_at IS NOT NULL AND url <> '')
GROUP BY CUBE (feed, month) HAVING count(*) > 0
"""
