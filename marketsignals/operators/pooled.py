"""Pooled linear models of next-day returns, fitted across all symbols.

Spark aggregates the examples into means and covariances. Every model and every penalty is then
solved from that one small matrix, without another pass over the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    lit,
    log1p,
    try_divide,
)

from marketsignals.functions.prices import simple_return
from marketsignals.functions.stats import r_squared, regression_metrics
from marketsignals.operators.bars import BAR_KEYS
from marketsignals.operators.forecasting import target_split, with_next_bar
from marketsignals.operators.news_joins import join_daily_news
from marketsignals.operators.rows import is_complete
from marketsignals.settings import DEFAULT_STUDY, StudySettings
from marketsignals.sources.scratch import materialize
from marketsignals.sources.tables import small_table

TARGET = "next_return"
PRICE_SIGNALS = ("return_1", "return_5", "ema_gap_10", "ema_gap_20", "range_share")
NEWS_SIGNALS = ("log_articles", "polarity_avg", "compound_avg")
SIGNALS = (*PRICE_SIGNALS, *NEWS_SIGNALS)

POOLED_MODELS = {"price": PRICE_SIGNALS, "price_news": SIGNALS}
PENALTIES = (0.001, 0.01, 0.05)

_SIGNAL_BASE_COLUMNS = {
    "return_1": "close_lag_1",
    "return_5": "close_lag_5",
    "ema_gap_10": "ema_10",
    "ema_gap_20": "ema_20",
}
_NUMERICAL_TOLERANCE = 1e-12
_MAX_LASSO_ITERATIONS = 100_000


def build_return_examples(
    features: DataFrame, settings: StudySettings = DEFAULT_STUDY
) -> DataFrame:
    """Compute scale-free ``PRICE_SIGNALS`` and the next-day return for trading days where all prices are positive."""
    close = col("close_price")
    examples = with_next_bar(features).select(
        *BAR_KEYS,
        target_split(settings).alias("split"),
        simple_return(close, col("next_close")).alias(TARGET),
        *(
            simple_return(col(base), close).alias(name)
            for name, base in _SIGNAL_BASE_COLUMNS.items()
        ),
        try_divide("high_low_range", close).alias("range_share"),
    )
    return examples.filter(is_complete(["split", TARGET, *PRICE_SIGNALS]))


def with_news_signals(examples: DataFrame, daily_sentiment: DataFrame) -> DataFrame:
    """Join the same-day ``NEWS_SIGNALS`` to each example."""
    news = daily_sentiment.withColumn("log_articles", log1p("article_count"))
    return join_daily_news(examples, news.select("symbol", "news_date", *NEWS_SIGNALS))


@dataclass(frozen=True)
class Moments:
    """Population moments of a set of columns. A constant column has zero standard deviation and zero correlations."""

    columns: tuple[str, ...]
    mean: np.ndarray
    deviation: np.ndarray
    correlation: np.ndarray

    def places(self, columns: Sequence[str]) -> list[int]:
        return [self.columns.index(name) for name in columns]


def compute_column_moments(df: DataFrame, columns: Sequence[str]) -> Moments | None:
    """Compute the moments of non-null columns, or return None if the input is empty.

    Uses two passes to avoid losing precision when the means are large.
    """
    first_pass = df.selectExpr(
        *(f"struct(avg({name}), max({name}) - min({name}))" for name in columns)
    ).first()
    if first_pass[0][0] is None:
        return None
    means, ranges = np.array(first_pass).T
    centred = [
        f"({name} - {float(mean)!r}D)"
        for name, mean in zip(columns, means, strict=True)
    ]
    triu_idx = np.triu_indices(len(columns))
    covariance = np.zeros((len(columns), len(columns)))
    cov_df = df.selectExpr(
        *(
            f"sum({centred[i]} * {centred[j]}) / count(*)"
            for i, j in zip(*triu_idx, strict=True)
        )
    )
    covariance[triu_idx] = covariance[triu_idx[::-1]] = cov_df.first()
    stddev = np.where(ranges > _NUMERICAL_TOLERANCE, np.sqrt(np.diag(covariance)), 0.0)
    scale = np.divide(1, stddev, out=np.zeros_like(stddev), where=stddev > 0)
    return Moments(tuple(columns), means, stddev, covariance * np.outer(scale, scale))


def solve_least_squares(
    moments: Moments, features: Sequence[str], target: str = TARGET
) -> dict[str, float]:
    """Return the ``intercept`` and feature coefficients, using the minimum-norm solution for collinear features."""
    feature_idx, (target_idx,) = moments.places(features), moments.places([target])
    eigvals, eigvecs = np.linalg.eigh(
        moments.correlation[np.ix_(feature_idx, feature_idx)]
    )
    nonzero = eigvals > _NUMERICAL_TOLERANCE
    # Determine rank from the scale-invariant correlations, but minimise the norm of the unscaled coefficients.
    lhs = eigvecs[:, nonzero].T * moments.deviation[feature_idx]
    rhs = (
        eigvecs[:, nonzero].T
        @ moments.correlation[feature_idx, target_idx]
        * moments.deviation[target_idx]
        / eigvals[nonzero]
    )
    slopes = np.linalg.lstsq(lhs, rhs)[0]
    intercept = float(moments.mean[target_idx] - moments.mean[feature_idx] @ slopes)
    return {"intercept": intercept} | dict(zip(features, slopes.tolist(), strict=True))


def solve_lasso(
    moments: Moments, features: Sequence[str], penalty: float, target: str = TARGET
) -> dict[str, float]:
    """Find the standardised coefficients that minimise ``SSE / 2n + penalty * sum(|b|)`` by coordinate descent."""
    feature_idx, (target_idx,) = moments.places(features), moments.places([target])
    corr_xx = moments.correlation[np.ix_(feature_idx, feature_idx)]
    corr_xy = moments.correlation[feature_idx, target_idx]
    slopes = np.zeros(len(feature_idx))
    for _ in range(_MAX_LASSO_ITERATIONS):
        previous_slopes = slopes.copy()
        for j in np.flatnonzero(moments.deviation[feature_idx]):
            unpenalised_slope = corr_xy[j] - corr_xx[j] @ slopes + slopes[j]
            slopes[j] = unpenalised_slope - np.clip(
                unpenalised_slope, -penalty, penalty
            )
        if np.abs(slopes - previous_slopes).max() < _NUMERICAL_TOLERANCE:
            return dict(zip(features, slopes.tolist(), strict=True))
    raise RuntimeError(
        f"the lasso did not converge in {_MAX_LASSO_ITERATIONS:,} sweeps"
    )


def fit_pooled_models(
    examples: DataFrame, models: Mapping[str, Sequence[str]] = POOLED_MODELS
) -> dict[str, dict[str, float]]:
    """Fit each model's coefficients on the training examples of all symbols. Return an empty dict if there are none."""
    columns = list(
        dict.fromkeys(name for features in models.values() for name in features)
    )
    moments = compute_column_moments(
        examples.filter(col("split") == "train"), [*columns, TARGET]
    )
    return (
        {
            name: solve_least_squares(moments, features)
            for name, features in models.items()
        }
        if moments
        else {}
    )


def score_pooled_models(
    examples: DataFrame, fitted_models: Mapping[str, Mapping[str, float]]
) -> DataFrame:
    """Compute regression metrics per model and split for the output of ``fit_pooled_models``."""
    map_entries = []
    for name, coefficients in fitted_models.items():
        terms = (
            col(term) * value
            for term, value in coefficients.items()
            if term != "intercept"
        )
        map_entries += [lit(name), sum(terms, lit(coefficients["intercept"]))]
    predictions = explode(create_map(*map_entries).cast("map<string,double>")).alias(
        "model", "prediction"
    )
    metrics = regression_metrics(TARGET, "prediction")
    return (
        examples.select("split", TARGET, predictions)
        .groupBy("model", "split")
        .agg(
            count("*").alias("scored_rows"),
            metrics["mae"],
            metrics["mse"],
            r_squared(TARGET, "prediction").alias("r2"),
        )
    )


def lasso_path(
    examples: DataFrame,
    features: Sequence[str] = SIGNALS,
    penalties: Sequence[float] = PENALTIES,
) -> DataFrame:
    """Fit a lasso on the training examples for each penalty and return each feature's standardised coefficient."""
    train = materialize(
        examples.filter(col("split") == "train").select(*features, TARGET), "examples"
    )
    moments = compute_column_moments(train, train.columns)
    rows = [
        (penalty_no, feature, penalty, coefficient)
        for penalty_no, penalty in enumerate(penalties if moments else (), start=1)
        for feature, coefficient in solve_lasso(moments, features, penalty).items()
    ]
    schema = "penalty_no int, feature string, penalty double, coefficient double"
    return small_table(examples.sparkSession, rows, schema)
