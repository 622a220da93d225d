"""Licence detection by hashing canonicalised text, using only DataFrame functions.

Canonicalisation removes differences that the SPDX matching guidelines ignore: case, whitespace, punctuation, comment
markers, clause numbering, copyright lines and spelling variants. Any other difference changes the digest, so a
licence with an added condition does not match the original.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    concat,
    count_if,
    explode,
    expr,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    replace,
    sequence,
    sha2,
    split,
    struct,
    xxhash64,
)

from marketsignals.llm.known_licenses import CATEGORIES, known_licenses
from marketsignals.llm.texts import sanitize_text
from marketsignals.operators.skew import join_lookup, repartition_small_input
from marketsignals.sources.scratch import materialize

# Maps equivalent spellings in licence text to their canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "whilst": "while",
}

_LINE_PREFIX = r"(?md)^[^\p{L}\p{N}\n]{0,40}"
# Must not match lines that merely start with "copyright", such as a line-wrapped "copyright notice".
_COPYRIGHT_LINE = r"(?:copyright[ :]*(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\) *\d{4}).*(?:\n\W{0,40}all rights reserved)?"
_CLAUSE_NUMBER = r"(?:\d{1,2}[.)]|[a-z]\)) "


def _canonical_lines(text: Column) -> Column:
    """Lowercase text, strip copyright lines and clause numbers, and keep only letters, digits and newlines."""
    text = regexp_replace(lower(text), r"\r\n?", "\n")
    text = regexp_replace(
        text, f"{_LINE_PREFIX}(?:{_COPYRIGHT_LINE}|{_CLAUSE_NUMBER})", ""
    )
    return regexp_replace(replace(text, lit("&"), lit("and")), r"[^\p{L}\p{N}\n]+", "")


def _digest(lines: Column) -> Column:
    text = replace(lines, lit("\n"))
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = replace(
            text, lit(variant.replace(" ", "")), lit(canonical.replace(" ", ""))
        )
    return sha2(text, 256)


def canonical_digest(text: Column | str) -> Column:
    """Return the SHA-256 digest of the full text's canonical form."""
    return _digest(_canonical_lines(sanitize_text(text)))


def _hash_passages(docs: DataFrame) -> DataFrame:
    """Return the ``digest`` of each full text (``place`` 0), followed by those of its paragraphs and lines."""
    row_key = struct("doc_id", xxhash64("text").alias("text_hash")).alias("row")
    canonical_df = docs.select(
        row_key, _canonical_lines(sanitize_text("text")).alias("lines")
    )
    passages = array_distinct(
        concat(array("lines"), split("lines", "\n\n"), split("lines", "\n"))
    )
    exploded_df = canonical_df.select(
        "row", posexplode_outer(passages).alias("place", "passage")
    )
    return exploded_df.select("row", "place", _digest(col("passage")).alias("digest"))


def scan_licenses(docs: DataFrame, licenses_df: DataFrame | None = None) -> DataFrame:
    """Match each full text in ``docs(doc_id, text)`` against ``licenses_df(license_id, category, text)``.

    Notices are usually embedded in longer texts, so each complete paragraph and line is also matched. Returns one
    row per input row: ``doc_id``, ``text_license`` (the licence matching the full text, or null), ``licenses`` (all
    matches, sorted) and ``category`` (the strictest of the matched ``CATEGORIES``, or ``unknown``).

    Null and empty texts on either side never match. If known licences share a canonical form, the lowest
    ``license_id`` is used. Rows with null or duplicate ids are matched independently. Other columns are ignored.
    """
    licenses_df = (
        known_licenses(docs.sparkSession) if licenses_df is None else licenses_df
    )
    strictness = array_position(lit(list(CATEGORIES)), col("category"))
    digests_df = licenses_df.dropna(subset="license_id").groupBy(
        canonical_digest("text").alias("digest")
    )
    digests_df = digests_df.agg(
        F.min(struct("license_id", strictness.alias("strictness"), "category")).alias(
            "license"
        )
    )
    digests_df = materialize(
        digests_df.filter(col("digest") != sha2(lit(""), 256)), "license-digests"
    )

    passages_df = _hash_passages(repartition_small_input(docs.select("doc_id", "text")))
    joined_df = join_lookup(
        passages_df, digests_df, ["digest"], "left", salt_by=["row"]
    ).select("row", "place", "license.*")
    matches_df = joined_df.filter("place = 0 OR license_id IS NOT NULL").groupBy("row")
    matches_df = matches_df.agg(
        expr("min(license_id) FILTER (WHERE place = 0) AS text_license"),
        expr("sort_array(collect_set(license_id)) AS licenses"),
        expr(
            "coalesce(max(struct(strictness, category)).category, 'unknown') AS category"
        ),
        count_if(col("place") == 0).alias("copies"),
    )
    with_duplicates_df = matches_df.withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    )
    return with_duplicates_df.select(
        "row.doc_id", "text_license", "licenses", "category"
    )
