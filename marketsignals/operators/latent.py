"""Per-symbol latent news themes, computed by exact truncated SVD of the uncentred TF-IDF matrix."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame

from marketsignals.operators.matrices import normalize_rows
from marketsignals.operators.tfidf import SymbolMatrices, SymbolMatrix
from marketsignals.settings import DEFAULT_TEXT

NUM_COMPONENTS = DEFAULT_TEXT.components
MIN_SINGULAR_VALUE = 1e-6
VOCABULARY_SEPARATOR = "_of_"
_SIGN_TIE_TOLERANCE = 1e-9


def feature_names(num_components: int = NUM_COMPONENTS) -> list[str]:
    """Return the latent feature column names, one per component."""
    return [f"tfidf_feature_{number}" for number in range(1, num_components + 1)]


def features_schema(num_components: int) -> str:
    """Return the DDL schema string for the ``feature_names`` columns."""
    return ", ".join(f"{name} double" for name in feature_names(num_components))


def leading_eigenvectors(
    gram: np.ndarray, num_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a symmetric matrix's largest eigenvalues in descending order, and their eigenvectors as columns."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return eigenvalues[::-1][:num_components], np.ascontiguousarray(
        eigenvectors[:, ::-1][:, :num_components]
    )


def with_fixed_signs(axes: np.ndarray) -> np.ndarray:
    """Flip signs so that each column's first entry of largest magnitude is positive. Rows are in term order."""
    if not axes.size:
        return axes
    max_abs_rows = np.argmax(
        np.abs(axes) >= np.abs(axes).max(axis=0) - _SIGN_TIE_TOLERANCE, axis=0
    )
    return axes * np.sign(axes[max_abs_rows, np.arange(axes.shape[1])])


def projected_columns(
    matrix: np.ndarray, axes: np.ndarray, num_components: int
) -> dict[str, np.ndarray]:
    """Project the rows onto ``axes`` and return the feature columns, zero-filling missing components."""
    projected = np.zeros((num_components, len(matrix)))
    projected[: axes.shape[1]] = (matrix @ axes).T
    return dict(zip(feature_names(num_components), projected, strict=True))


def _truncated_svd(
    weights: np.ndarray, num_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leading singular values, and the right singular vectors as columns.

    The vectors come from the smaller Gram matrix. The singular values are computed directly from the weights,
    because square roots of eigenvalues are too imprecise to distinguish a tiny singular value from zero.
    """
    if weights.shape[0] < weights.shape[1]:
        axes = weights.T @ leading_eigenvectors(weights @ weights.T, num_components)[1]
        singular_values = np.linalg.norm(axes, axis=0)
    else:
        axes = leading_eigenvectors(weights.T @ weights, num_components)[1]
        singular_values = np.linalg.norm(weights @ axes, axis=0)
    is_nonzero = singular_values >= MIN_SINGULAR_VALUE
    return singular_values[is_nonzero], with_fixed_signs(
        normalize_rows(axes[:, is_nonzero].T).T
    )


def compute_term_loadings(matrices: SymbolMatrices) -> DataFrame:
    """Compute the loading per symbol, component and vocabulary term, along with the component's singular value."""
    num_components = matrices.settings.components

    def compute_loadings(matrix: SymbolMatrix) -> Mapping[str, ArrayLike]:
        singular_values, axes = _truncated_svd(matrix.weights, num_components)
        term_indices, component_indices = np.indices(
            axes.shape, dtype=np.int32
        ).reshape(2, -1)
        return {
            "component": component_indices + 1,
            "term": matrix.terms.take(term_indices),
            "loading": axes[term_indices, component_indices],
            "singular_value": singular_values[component_indices],
        }

    return matrices.describe(
        compute_loadings,
        "component int, term string, loading double, singular_value double",
    )


def vocabulary_feature_names(
    vocabulary: tuple[int, int], num_components: int
) -> list[str]:
    """Return the ``feature_names`` suffixed with ``vocabulary``, a (maximum n-gram length, size) pair."""
    return [
        f"{name}{VOCABULARY_SEPARATOR}{vocabulary[0]}_{vocabulary[1]}"
        for name in feature_names(num_components)
    ]


def daily_text_features(
    matrices: SymbolMatrices, vocabularies: Sequence[tuple[int, int]] = ()
) -> DataFrame:
    """Compute the article count, the previous news day's count and the latent features per symbol and news day.

    Features are zero for days with no vocabulary terms and for components beyond the rank of the symbol's matrix.
    If ``vocabularies`` is given, the matrices are ``narrowed`` to each and the columns use ``vocabulary_feature_names``.
    """
    num_components = matrices.settings.components
    feature_cols = [
        name
        for vocabulary in vocabularies
        for name in vocabulary_feature_names(vocabulary, num_components)
    ]
    feature_cols = feature_cols or feature_names(num_components)

    def compute_features(matrix: SymbolMatrix) -> Mapping[str, ArrayLike]:
        feature_values, previous_terms = [], None
        for submatrix in [
            matrix.narrowed(*vocabulary) for vocabulary in vocabularies
        ] or [matrix]:
            # Reuse the projection when possible: a symbol with few terms has the same vocabulary at several sizes.
            if previous_terms is None or not submatrix.terms.equals(previous_terms):
                weights = submatrix.weights
                previous_terms = submatrix.terms
                projected = projected_columns(
                    weights, _truncated_svd(weights, num_components)[1], num_components
                )
            feature_values += projected.values()
        return {
            "news_date": matrix.news_dates,
            "article_count": matrix.article_counts,
            "article_count_lag_1": np.append(0, matrix.article_counts[:-1]),
            **dict(zip(feature_cols, feature_values, strict=True)),
        }

    counts_schema = "article_count bigint, article_count_lag_1 bigint"
    return matrices.describe(
        compute_features,
        f"news_date date, {counts_schema}, {', '.join(f'{name} double' for name in feature_cols)}",
    )
