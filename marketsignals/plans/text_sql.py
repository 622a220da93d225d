"""DuckDB SQL equivalents of the queries in ``text``."""

from __future__ import annotations

from marketsignals.plans.sql_fragments import strip_whitespace

DATED_ARTICLES = f"""
SELECT DISTINCT *, published_at::DATE AS news_date,
       {strip_whitespace(f"{strip_whitespace('title')} || ' ' || {strip_whitespace('summary')}")} AS text_for_nlp
FROM news_articles WHERE published_at IS NOT NULL AND text_for_nlp <> ''
"""

PREPARED_NEWS = f"SELECT article_id, symbol, published_at, news_date, text_for_nlp FROM ({DATED_ARTICLES})"

SYMBOL_TAGS = f"""
SELECT article_id, k.symbol AS tagged_symbol, topic, count(DISTINCT lower(keyword)) AS keywords_matched,
       k.symbol = n.symbol AS is_own
FROM (SELECT *, lower(text_for_nlp) AS text FROM ({PREPARED_NEWS})) n
JOIN topic_keywords k ON keyword <> '' AND contains(text, lower(keyword)) GROUP BY ALL
"""

KEYWORD_AUDIT = rf"""
WITH listed AS (SELECT DISTINCT symbol, topic, lower(keyword) AS keyword FROM topic_keywords WHERE keyword <> ''),
found AS (
    SELECT symbol, topic, keyword, article_id, count(DISTINCT keyword) OVER (PARTITION BY article_id) AS keywords,
           regexp_matches(' ' || text || ' ', '[^\pL\pN_]' || regexp_escape(keyword) || '[^\pL\pN_]') AS is_whole
    FROM (SELECT *, lower(text_for_nlp) AS text FROM ({PREPARED_NEWS})) JOIN listed USING (symbol)
    WHERE contains(text, keyword))
SELECT symbol, topic, keyword, count(article_id) AS articles, count(*) FILTER (NOT is_whole) AS inside_word_only,
       count(*) FILTER (keywords = 1) AS only_keyword
FROM listed LEFT JOIN found USING (symbol, topic, keyword) GROUP BY ALL
"""

SYMBOL_CO_MENTIONS = f"""
WITH mentions AS (
    SELECT *, count(*) OVER (PARTITION BY symbol) AS articles
    FROM (SELECT DISTINCT article_id, tagged_symbol AS symbol FROM ({SYMBOL_TAGS})))
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS articles_both, a.articles AS articles_a,
       b.articles AS articles_b, count(*) / (a.articles + b.articles - count(*)) AS overlap
FROM mentions a JOIN mentions b USING (article_id) WHERE a.symbol < b.symbol
GROUP BY a.symbol, b.symbol, a.articles, b.articles
"""

DAILY_NEWS_TEXT = f"""
SELECT symbol, news_date, count(*) AS article_count,
       string_agg(text_for_nlp, ' ' ORDER BY published_at, article_id) AS combined_text
FROM ({PREPARED_NEWS}) GROUP BY ALL
"""

DAILY_TERM_COUNTS = rf"""
WITH documents AS (
    SELECT symbol, news_date, regexp_extract_all(lower(combined_text), '[\pL\pN_]{{2,}}') AS tokens
    FROM ({DAILY_NEWS_TEXT})),
words AS (
    SELECT *, lead(token) OVER (PARTITION BY symbol, news_date ORDER BY place) AS next_token
    FROM (SELECT symbol, news_date, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM documents)
    WHERE token NOT IN (SELECT word FROM stop_words))
SELECT symbol, news_date, term, count(*) AS term_count
FROM (SELECT symbol, news_date, unnest([token, token || ' ' || next_token]) AS term FROM words)
WHERE term IS NOT NULL GROUP BY ALL
"""


def _vocabulary_sql(date_filter: str) -> str:
    return f"""
    SELECT symbol, term,
           row_number() OVER (PARTITION BY symbol ORDER BY sum(term_count) DESC, term)::INTEGER AS term_rank,
           sum(term_count)::BIGINT AS total_count, count(*) AS day_count, ln((1 + days) / (1 + count(*))) + 1 AS idf
    FROM ({DAILY_TERM_COUNTS})
    JOIN (SELECT symbol, count(*) AS days FROM ({DAILY_NEWS_TEXT}) WHERE {date_filter} GROUP BY symbol) USING (symbol)
    WHERE {date_filter} GROUP BY symbol, term, days QUALIFY term_rank <= 300
    """


def _weights(vocabulary_query: str, date_filter: str) -> str:
    return f"""
    SELECT symbol, news_date, term,
           term_count * idf / sqrt(sum((term_count * idf) ^ 2) OVER (PARTITION BY symbol, news_date)) AS weight
    FROM ({DAILY_TERM_COUNTS}) JOIN ({vocabulary_query}) USING (symbol, term) WHERE {date_filter}
    """


TOP_VOCABULARY = _vocabulary_sql("true")
DAILY_TFIDF = _weights(TOP_VOCABULARY, "true")
FROZEN_VOCABULARY_TFIDF = _weights(
    _vocabulary_sql("year(news_date) = 2023"),
    "strftime(news_date, '%Y-%m') = '2024-01'",
)

MONTHLY_TOP_TERMS = f"""
SELECT *, sum(estimated_count) OVER (PARTITION BY month_start)::BIGINT AS month_total
FROM (SELECT date_trunc('month', news_date)::DATE AS month_start, term, sum(term_count)::BIGINT AS estimated_count
      FROM ({DAILY_TERM_COUNTS}) GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY month_start ORDER BY estimated_count DESC, term) <= 300
"""
