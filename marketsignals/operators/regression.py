"""Ordinary least squares for many small samples: one fit per symbol and model.

All fits have an intercept, no scaling and no regularisation. Collinear features get the minimum-norm
solution (excluding the intercept), so a feature that is constant in training gets a coefficient of 0.

The input has one row per symbol and day, so group size is bounded by the date range. It is shuffled
once, regardless of the number of models.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, explode, expr, lit, map_concat

from marketsignals.operators.matrices import to_ragged_lists, to_matrix
from marketsignals.operators.splits import split_column
from marketsignals.sources.tables import require_columns

MODEL_SCHEMA = "symbol string, model string, sample string, train_rows bigint, intercept double, coefficients map<string,double>"
_ARROW_MODEL_SCHEMA = pa.schema(
    {
        "symbol": pa.string(),
        "model": pa.string(),
        "sample": pa.string(),
        "train_rows": pa.int64(),
        "intercept": pa.float64(),
        "coefficients": pa.map_(pa.string(), pa.float64()),
    }
)

_PREDICTIONS_DDL = "predictions array<struct<trade_date: date, split: string, actual: double, prediction: double>>"

# Variation in any direction below this fraction of the feature matrix norm is treated as floating-point noise.
_NOISE_FLOOR = 1e-13


@dataclass(frozen=True)
class ModelSpec:
    """Specification of a model to fit for every symbol.

    The column ``split_<sample>`` assigns each row to a split: ``train`` to fit on it, any other label to predict it,
    or null to skip it. The ``features`` of a row that is not skipped must not be null.
    """

    name: str
    features: tuple[str, ...]
    sample: str


def get_feature_columns(specs: Iterable[ModelSpec]) -> list[str]:
    """Return the distinct feature columns used by the models."""
    return list(dict.fromkeys(name for spec in specs for name in spec.features))


def fit_least_squares(
    features: np.ndarray, target: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the intercept and minimum-norm least-squares coefficients.

    Lags and averages of one price are nearly collinear, so this decomposes the centred design matrix directly.
    Normal equations would square the condition number and make small singular values indistinguishable from zero.
    """
    # Subtracting the first row before the mean makes a constant column exactly zero.
    shifted = features - features[0], target - target[0]
    centred, centred_target = (values - values.mean(axis=0) for values in shifted)
    tolerance = _NOISE_FLOOR * np.linalg.norm(features)
    centred_norm = np.linalg.norm(centred)
    coefficients = np.zeros(features.shape[1])
    varying = centred.any(axis=0)
    if centred_norm > tolerance:
        coefficients[varying] = np.linalg.lstsq(
            centred[:, varying], centred_target, rcond=tolerance / centred_norm
        )[0]
    return float(target.mean() - features.mean(axis=0) @ coefficients), coefficients


class _FitResult(NamedTuple):
    """One symbol's fitted model and predictions, with their row indices (``scored``) and split labels (``splits``)."""

    spec: ModelSpec
    train_rows: int
    intercept: float
    slopes: np.ndarray
    scored: np.ndarray
    splits: pa.Array
    predictions: np.ndarray


def _get_sample_names(specs: Iterable[ModelSpec]) -> list[str]:
    return list(dict.fromkeys(spec.sample for spec in specs))


def _model_input(
    rows: DataFrame, specs: Sequence[ModelSpec], target: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Pack numeric and split columns into two arrays to reduce the per-column overhead of sending a group to Python."""
    numeric_cols = [*get_feature_columns(specs), target]
    split_cols = list(map(split_column, _get_sample_names(specs)))
    require_columns(rows, [*numeric_cols, *split_cols], "the input of the models")
    return rows.selectExpr(
        *dict.fromkeys(["symbol", "trade_date", *keep]),
        f"array({', '.join(f'double({name})' for name in numeric_cols)}) AS _numbers",
        f"array({', '.join(split_cols)}) AS _splits",
    )


def _fit_symbol(
    days: pa.Table, specs: Sequence[ModelSpec], min_rows: int
) -> Iterator[_FitResult]:
    features = get_feature_columns(specs)
    samples = _get_sample_names(specs)
    matrix = to_matrix(days["_numbers"], len(features) + 1)
    split_labels = days["_splits"].combine_chunks().flatten()
    date_order = np.argsort(days["trade_date"].to_numpy())
    is_train, is_scored = (
        np.asarray(compare(split_labels, "train").fill_null(False)).reshape(
            -1, len(samples)
        )[date_order]
        for compare in (pc.equal, pc.not_equal)
    )
    for sample_idx, sample in enumerate(samples):
        train = matrix[date_order[is_train[:, sample_idx]]]
        scored_idx = date_order[is_scored[:, sample_idx]]
        splits = split_labels.take(scored_idx * len(samples) + sample_idx)
        for spec in specs:
            if (
                spec.sample == sample
                and len(train) > len(spec.features)
                and len(train) >= min_rows
            ):
                feature_idx = list(map(features.index, spec.features))
                intercept, slopes = fit_least_squares(
                    train[:, feature_idx], train[:, -1]
                )
                predictions = intercept + matrix[scored_idx][:, feature_idx] @ slopes
                yield _FitResult(
                    spec, len(train), intercept, slopes, scored_idx, splits, predictions
                )


def _to_model_table(days: pa.Table, fits: Iterable[_FitResult]) -> pa.Table:
    records = []
    for spec, train_rows, intercept, slopes, *_ in fits:
        coefficients = dict(zip(spec.features, slopes.tolist(), strict=True))
        model = (
            days["symbol"][0].as_py(),
            spec.name,
            spec.sample,
            train_rows,
            intercept,
            coefficients,
        )
        records.append(dict(zip(_ARROW_MODEL_SCHEMA.names, model, strict=True)))
    return pa.Table.from_pylist(records, _ARROW_MODEL_SCHEMA)


def fit_ols(
    rows: DataFrame, specs: Sequence[ModelSpec], target: str, min_rows: int = 0
) -> DataFrame:
    """Fit every spec for every symbol and return one ``MODEL_SCHEMA`` row per fit.

    A fit requires more training rows than features, and at least ``min_rows``.
    """

    def fit_group(days: pa.Table) -> pa.Table:
        return _to_model_table(days, _fit_symbol(days, specs, min_rows))

    return (
        _model_input(rows, specs, target)
        .groupBy("symbol")
        .applyInArrow(fit_group, MODEL_SCHEMA)
    )


def fit_with_predictions(
    rows: DataFrame, specs: Sequence[ModelSpec], target: str
) -> DataFrame:
    """Fit once and return the ``fit_ols`` rows, each with a ``predictions`` array matching ``fit_and_predict``."""

    def fit_group(days: pa.Table) -> pa.Table:
        fits = list(_fit_symbol(days, specs, 0))
        if not fits:
            return pa.table({})
        scored_idx = np.concatenate([fit.scored for fit in fits])
        columns = {
            "trade_date": days["trade_date"].combine_chunks().take(scored_idx),
            "split": pa.concat_arrays([fit.splits for fit in fits]),
            "actual": to_matrix(days["_numbers"], len(get_feature_columns(specs)) + 1)[
                scored_idx, -1
            ],
            "prediction": np.concatenate([fit.predictions for fit in fits]),
        }
        predictions = pa.StructArray.from_arrays(list(columns.values()), list(columns))
        lengths = np.array([len(fit.scored) for fit in fits])
        return _to_model_table(days, fits).append_column(
            "predictions", to_ragged_lists(lengths, predictions)
        )

    return (
        _model_input(rows, specs, target)
        .groupBy("symbol")
        .applyInArrow(fit_group, f"{MODEL_SCHEMA}, {_PREDICTIONS_DDL}")
    )


def fit_and_predict(
    rows: DataFrame,
    specs: Sequence[ModelSpec],
    target: str,
    keep: Sequence[str] = (),
    min_rows: int = 0,
) -> DataFrame:
    """Fit as ``fit_ols`` does and predict in the same pass, for models that do not need to be stored.

    Returns one row per model and predicted row, with the input's ``symbol``, target and ``keep`` columns plus
    ``model``, ``train_rows``, ``split`` and ``prediction``.
    """
    passthrough_cols = ["symbol", *keep, target]

    def fit_and_predict_group(days: pa.Table) -> pa.Table:
        fits = list(_fit_symbol(days, specs, min_rows))
        if not fits:
            return pa.table({})
        fit_idx = np.repeat(np.arange(len(fits)), [len(fit.scored) for fit in fits])
        scored_rows = days.select(passthrough_cols).take(
            np.concatenate([fit.scored for fit in fits])
        )
        prediction_cols = {
            "model": pa.array([fit.spec.name for fit in fits], pa.string()).take(
                fit_idx
            ),
            "train_rows": np.array([fit.train_rows for fit in fits])[fit_idx],
            "split": pa.concat_arrays([fit.splits for fit in fits]),
            "prediction": np.concatenate([fit.predictions for fit in fits]),
        }
        return pa.table(
            dict(zip(passthrough_cols, scored_rows.columns, strict=True))
            | prediction_cols
        )

    examples = _model_input(rows, specs, target, passthrough_cols)
    fields = ", ".join(
        f"{name} {data_type}"
        for name, data_type in examples.select(*passthrough_cols).dtypes
    )
    schema = (
        f"{fields}, model string, train_rows bigint, split string, prediction double"
    )
    return examples.groupBy("symbol").applyInArrow(fit_and_predict_group, schema)


def predict(
    rows: DataFrame, models: DataFrame, features: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to the stored models on ``symbol`` and ``sample`` and add ``prediction``.

    ``features`` must list every column the models use. Each model ignores nulls in features it does not use.
    With ``how="left"``, rows without a matching model are kept with a null prediction.
    """
    require_columns(rows, features, "the input of the models")
    slopes = {
        f"_slope_{name}": expr(f"try_element_at(coefficients, '{name}')")
        for name in features
    }
    terms = (
        f"IF(_slope_{name} IS NULL, 0, _slope_{name} * {name})" for name in features
    )
    joined = rows.join(
        models.withColumns(slopes).drop("coefficients"), ["symbol", "sample"], how
    )
    return joined.withColumn(
        "prediction", expr(" + ".join(["intercept", *terms]))
    ).drop("intercept", *slopes)


def explode_coefficients(models: DataFrame) -> DataFrame:
    """Return one row per symbol, model and ``term`` (a feature name or ``intercept``)."""
    terms = map_concat(create_map(lit("intercept"), "intercept"), "coefficients")
    return models.select(
        "symbol", "model", explode(terms).alias("term", "coefficient"), "train_rows"
    )
