"""Latent themes shared by all symbols, using a single fixed-size vocabulary.

The TF-IDF matrix has one row per symbol and news day, but its Gram matrix is only vocabulary size squared.
Each task computes a partial Gram matrix, and nothing larger than their sum is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marketsignals.operators.articles import NEWS_DAY_KEY
from marketsignals.operators.latent import (
    NUM_COMPONENTS,
    MIN_SINGULAR_VALUE,
    features_schema,
    leading_eigenvectors,
    projected_columns,
    with_fixed_signs,
)
from marketsignals.operators.matrices import (
    to_dense_matrix,
    sum_batch_matrices,
    to_lists,
    normalize_rows,
)
from marketsignals.operators.terms import (
    Documents,
    count_vectors,
    collect_frequent_terms,
)
from marketsignals.operators.tfidf import smooth_idf
from marketsignals.settings import DEFAULT_TEXT
from marketsignals.sources.scratch import materialize

MAX_EXACT_TERMS = 2_000


@dataclass(frozen=True)
class MarketThemes:
    """A lexicographically sorted vocabulary, its inverse document frequencies, and one column of ``axes`` per theme."""

    terms: list[str]
    idf: np.ndarray
    axes: np.ndarray

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per term, with its ``idf`` and theme ``loadings``."""
        columns = {
            "term": pa.array(self.terms, pa.string()),
            "idf": self.idf,
            "loadings": to_lists(self.axes),
        }
        return spark.createDataFrame(pa.table(columns))


def _weights(batch: pa.RecordBatch, idf: np.ndarray) -> np.ndarray:
    return normalize_rows(to_dense_matrix(batch["features"], len(idf)) * idf)


def _leading_axes(
    vectors: DataFrame, idf: np.ndarray, num_components: int
) -> np.ndarray:
    def compute_batch_gram(batch: pa.RecordBatch) -> np.ndarray:
        weights = _weights(batch, idf)
        return weights.T @ weights

    gram = sum_batch_matrices(
        vectors.select("features"), compute_batch_gram, (len(idf), len(idf))
    )
    eigenvalues, axes = leading_eigenvectors(gram, num_components)
    # Eigenvalues that should be zero carry rounding error proportional to the largest eigenvalue.
    tolerance = eigenvalues.max(initial=0) * len(idf) * np.finfo(float).eps
    return with_fixed_signs(
        axes[:, eigenvalues >= max(MIN_SINGULAR_VALUE**2, tolerance)]
    )


def project(
    vectors: DataFrame, themes: MarketThemes, num_components: int = NUM_COMPONENTS
) -> DataFrame:
    """Project news days onto the themes. ``vectors`` must be ``count_vectors`` over ``themes.terms``."""

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = {name: batch[name] for name in NEWS_DAY_KEY}
            yield pa.record_batch(
                keys
                | projected_columns(
                    _weights(batch, themes.idf), themes.axes, num_components
                )
            )

    return vectors.mapInArrow(
        project_batches,
        f"symbol string, news_date date, {features_schema(num_components)}",
    )


def fit_market_themes(
    documents: Documents,
    vocabulary_size: int = DEFAULT_TEXT.max_terms,
    num_components: int = NUM_COMPONENTS,
) -> tuple[MarketThemes, DataFrame]:
    """Fit themes on the ``vocabulary_size`` most frequent terms and return them with each news day's projection."""
    if vocabulary_size > MAX_EXACT_TERMS:
        raise ValueError(
            f"an exact decomposition takes at most {MAX_EXACT_TERMS:,} terms; see wide_themes"
        )
    documents = documents.stored()
    vocabulary = collect_frequent_terms(documents, vocabulary_size)
    terms = [entry.term for entry in vocabulary]
    vectors = materialize(count_vectors(documents, terms), "count-vectors")
    idf = smooth_idf(
        vectors.count(), np.array([entry.document_count for entry in vocabulary])
    )
    themes = MarketThemes(terms, idf, _leading_axes(vectors, idf, num_components))
    return themes, project(vectors, themes, num_components)
