"""Brute-force DuckDB reference queries used by the tests to check the exact parts of some query results."""

from marketsignals.llm.queries import URL_RULES


def _lower(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


_WORDS_SQL = rf"""
SELECT doc_id, coalesce(regexp_extract_all({_lower("text")}, '[^\x20\x09-\x0D]+'), []) AS words FROM documents
"""

DOCUMENT_DUPLICATES = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[n:n + 4], ' ') FOR n IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM ({_WORDS_SQL}) WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT shared.doc_id, other FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other),
degrees AS (SELECT doc_id, count(*) AS degree FROM links WHERE doc_id != other GROUP BY ALL)
SELECT doc_id, n_shingles, min(other) AS component_id, coalesce(degree, 0) AS n_links
FROM sizes JOIN reached USING (doc_id) LEFT JOIN degrees USING (doc_id) GROUP BY ALL
"""

# DuckDB has no CRC-32 function, so this query reads an additional table, folds(doc_id, held_out).
UNIGRAM_LIKELIHOODS = f"""
WITH tokens AS (SELECT doc_id, unnest(list_append(words, '')) AS token FROM ({_WORDS_SQL})),
counts AS (SELECT token, count(*) AS count FROM tokens JOIN folds USING (doc_id) WHERE NOT held_out GROUP BY ALL),
totals AS (SELECT sum(count)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(count) AS n_known, train_tokens,
       sum(log10((coalesce(count, 0) + 1) / (train_tokens + vocabulary + 1))) AS base_score
FROM tokens JOIN folds USING (doc_id) LEFT JOIN counts USING (token), totals GROUP BY ALL
"""

MATCHING_URL_RULES = f"""
WITH rules(suffix, prefix, verdict) AS (VALUES {", ".join(map(repr, URL_RULES))}),
urls AS (
    SELECT page_id, {_lower("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, arg_max(suffix || prefix, length(suffix || prefix)) AS rule
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || suffix) AND starts_with(path, prefix) GROUP BY ALL
"""
