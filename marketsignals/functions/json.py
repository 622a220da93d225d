"""Permissive JSON parsing. A field of the wrong type becomes null without affecting other fields."""

from __future__ import annotations

import json
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    try_parse_json,
    try_variant_get,
    when,
)

# Randomly generated to avoid collisions with input data.
_SENTINEL = uuid4().hex


def _parse_with_sentinel(text: Column) -> Column:
    """Parse the text as the first element of a JSON array whose second element is the sentinel.

    Spark stops parsing after the first complete value and would accept ``{} trailing junk``. If the text has trailing
    content or closes the array itself, the sentinel is no longer the second element.
    """
    parsed = try_parse_json(concat(lit("["), text, lit(f',"{_SENTINEL}"]')))
    return explode(array(parsed))


def _deduplicate_json_keys(texts: pa.Array) -> pa.Array:
    def normalize_json(text: str | None) -> str | None:
        try:
            # parse_constant=int rejects NaN and Infinity, which are invalid JSON but accepted by default.
            return text and json.dumps(json.loads(text, parse_constant=int))
        except (ValueError, RecursionError):
            return None

    return pa.array(map(normalize_json, texts.to_pylist()), pa.string())


def with_parsed_json(df: DataFrame, text: Column) -> DataFrame:
    """Parse JSON text once per row into a ``document`` variant column for ``json_field`` and ``is_valid_json``.

    Whether Spark accepts duplicate keys depends on a session setting. Only the few rows that Spark rejects fall back
    to Python's parser, which keeps the last value of each key.
    """
    parsed = df.withColumn("_direct", _parse_with_sentinel(text))
    normalized = arrow_udf(_deduplicate_json_keys, "string")(
        when(col("_direct").isNull(), text)
    )
    retried = parsed.withColumn("_rewritten", normalized).withColumn(
        "_retried", _parse_with_sentinel(col("_rewritten"))
    )
    return retried.select(
        *df.columns, coalesce("_direct", "_retried").alias("document")
    )


def is_valid_json(document: str) -> Column:
    """Return whether the text passed to ``with_parsed_json`` was exactly one JSON value."""
    return try_variant_get(document, "$[1]", "string").eqNullSafe(_SENTINEL)


def json_field(document: str, path: str, data_type: str = "variant") -> Column:
    """Extract the value at a dotted path, or null if a key is missing or a parent is not an object."""
    return when(
        is_valid_json(document), try_variant_get(document, f"$[0].{path}", data_type)
    )


def json_string(column: str) -> Column:
    """Cast a variant to string if it holds a JSON string, otherwise return null."""
    return expr(
        f"IF(schema_of_variant({column}) = 'STRING', CAST({column} AS string), NULL)"
    )


def json_integer(column: str) -> Column:
    """Cast a variant to bigint if it holds a JSON integer, otherwise return null."""
    return expr(
        f"IF(schema_of_variant({column}) = 'BIGINT', try_cast({column} AS bigint), NULL)"
    )
