"""Apply a term weight table of any size to documents.

Most of a document's terms are common terms. Their weights are shipped in the task closure and summed map-side,
so only the remaining terms are joined with the table. The choice of common terms does not affect the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit

from marketsignals.operators.matrices import to_ragged_lists
from marketsignals.operators.skew import estimate_input_bytes, join_lookup
from marketsignals.operators.term_batches import count_terms, slice_text_batches
from marketsignals.operators.terms import (
    MAX_VOCABULARY_SIZE,
    Documents,
    collect_frequent_terms,
)
from marketsignals.sources.scratch import materialize
from marketsignals.sources.tables import small_table

COMMON_TERMS = MAX_VOCABULARY_SIZE

_SAMPLE_BYTES = 8 << 20
_FIXED_POINT_SCALE = 1_000_000


def _collect_common_term_weights(documents: Documents, model: DataFrame) -> pa.Table:
    """Collect the most frequent terms in a sample of the documents, with their weights (0 if missing)."""
    fraction = min(1.0, _SAMPLE_BYTES / max(estimate_input_bytes(documents.rows), 1))
    sample = replace(
        documents, rows=documents.texts.sample(fraction, seed=0), long_counts=None
    )
    terms = [(row.term,) for row in collect_frequent_terms(sample, COMMON_TERMS)]
    terms_df = small_table(model.sparkSession, terms, "term string")
    return (
        terms_df.join(
            model.join(broadcast(terms_df), "term", "left_semi"), "term", "left"
        )
        .fillna(0)
        .toArrow()
    )


def _sum_common_term_weights(
    documents: Documents, common_weights: pa.Table
) -> DataFrame:
    """Return each text's distinct term count (``terms``), sums of common term weights and list of ``rare`` terms."""
    keys = list(documents.keys)
    stop_words = documents.stop_words
    ngrams = documents.ngrams
    common_terms = common_weights["term"].combine_chunks()
    weights = {
        name: common_weights[name].to_numpy()
        for name in common_weights.column_names
        if name != "term"
    }

    def sum_batch_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            matrix = count_terms(batch["text"], stop_words, ngrams)
            terms = matrix.terms()
            indices = (
                pc.index_in(terms, common_terms)
                .fill_null(-1)
                .to_numpy()[matrix.columns]
            )
            rare_idx = np.flatnonzero(indices < 0)
            rare_idx = rare_idx[np.argsort(matrix.rows[rare_idx], kind="stable")]
            result = {key: batch[key] for key in keys} | {
                "terms": np.bincount(matrix.rows, minlength=len(batch))
            }
            for name, values in weights.items():
                result[name] = np.bincount(
                    matrix.rows, np.append(values, 0.0)[indices], len(batch)
                ).astype(np.int64)
            lengths = np.bincount(matrix.rows[rare_idx], minlength=len(batch))
            yield pa.record_batch(
                result
                | {
                    "rare": to_ragged_lists(
                        lengths, terms.take(matrix.columns[rare_idx])
                    )
                }
            )

    texts = documents.texts.select(*keys, "text")
    sum_fields = (f"{name} bigint" for name in ["terms", *weights])
    return texts.mapInArrow(
        sum_batch_weights,
        ", ".join(
            [texts.select(*keys).schema.toDDL(), *sum_fields, "rare array<string>"]
        ),
    )


def sum_term_weights(documents: Documents, model: DataFrame) -> DataFrame:
    """Replace each document's text with its distinct term count (``terms``) and each weight summed over those terms.

    Weights are summed as fixed-point integers (millionths), so identical texts get identical sums in any term order.
    """
    keys = list(documents.keys)
    weight_cols = model.drop("term").columns
    model = model.selectExpr(
        "term",
        *(
            f"bigint({name}::decimal(8, 6) * {_FIXED_POINT_SCALE}) AS {name}"
            for name in weight_cols
        ),
    )
    common_sums = materialize(
        _sum_common_term_weights(
            documents, _collect_common_term_weights(documents, model)
        ),
        "common-sums",
    )
    rare_terms = common_sums.select(
        *keys, explode("rare").alias("term"), lit(0).alias("terms")
    )
    if documents.long_counts is not None:
        rare_terms = rare_terms.union(
            documents.long_counts.select(*keys, "term", lit(1))
        )
    partial_sums = common_sums.drop("rare").unionByName(
        join_lookup(rare_terms, model, ["term"], "left", salt_by=keys).drop("term")
    )
    sum_exprs = ((F.sum(name) / _FIXED_POINT_SCALE).alias(name) for name in weight_cols)
    totals = partial_sums.groupBy(*keys).agg(F.sum("terms").alias("terms"), *sum_exprs)
    return (
        documents.rows.drop("text")
        .join(totals, keys, "left")
        .fillna(0, ["terms", *weight_cols])
    )
