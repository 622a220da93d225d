"""Aggregate expressions for regression metrics and correlation that also handle constant input.

The arguments are column names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Differences below this tolerance are treated as floating-point noise.
VARIATION_TOLERANCE = 1e-9
# A mean squared error below this tolerance counts as a perfect fit.
PERFECT_FIT_TOLERANCE = 1e-12


def round_metric(column: str) -> Column:
    """Round half to even at four decimal places for display."""
    return expr(f"bround({column}, 4)")


def _has_variation_sql(column: str) -> str:
    return f"max({column}) - min({column}) >= {VARIATION_TOLERANCE}"


def has_variation(column: str) -> Column:
    """Return whether a group's values differ by more than floating-point noise."""
    return expr(_has_variation_sql(column))


def correlation(left: str, right: str) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if either is constant."""
    pearson = f"try_divide(covar_pop({left}, {right}), stddev_pop({left}) * stddev_pop({right}))"
    return expr(
        f"IF({_has_variation_sql(left)} AND {_has_variation_sql(right)}, {pearson}, NULL)"
    )


def _mean_squared_error_sql(actual: str, predicted: str) -> str:
    return f"avg(pow(({predicted}) - ({actual}), 2))"


def _r_squared_sql(actual: str, predicted: str) -> str:
    unexplained_fraction = (
        f"try_divide({_mean_squared_error_sql(actual, predicted)}, var_pop({actual}))"
    )
    return f"IF(max({actual}) > min({actual}), 1 - {unexplained_fraction}, NULL)"


def r_squared(actual: str, predicted: str) -> Column:
    """Return ``1 - SSE / SST`` using the group mean, or null if ``actual`` is constant."""
    return expr(_r_squared_sql(actual, predicted))


def regression_metrics(
    actual: str, predicted: str, prefix: str = ""
) -> dict[str, Column]:
    """Build ``r2``, ``mse``, ``rmse`` and ``mae`` aggregates, aliased with ``prefix``. Null actuals are skipped.

    ``r2`` may be negative and is null for fewer than two rows. A constant target scores 1 for a perfect fit, else 0.
    """
    mse = _mean_squared_error_sql(actual, predicted)
    r2 = f"coalesce({_r_squared_sql(actual, predicted)}, double({mse} < {PERFECT_FIT_TOLERANCE}))"
    metrics = {
        "r2": f"IF(count({actual}) >= 2, {r2}, NULL)",
        "mse": mse,
        "rmse": f"sqrt({mse})",
        "mae": f"avg(abs(({predicted}) - ({actual})))",
    }
    return {
        name: expr(f"{metric} AS {prefix}{name}") for name, metric in metrics.items()
    }
