"""Grid search over text settings, minimizing the test error of each symbol's model with latent text features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import split, substring_index, transform_keys

from marketsignals.operators import study
from marketsignals.operators.latent import (
    VOCABULARY_SEPARATOR,
    daily_text_features,
    feature_names,
    vocabulary_feature_names,
)
from marketsignals.operators.news_joins import join_daily_news
from marketsignals.operators.regression import ModelSpec
from marketsignals.operators.tfidf import SymbolMatrices
from marketsignals.settings import DEFAULT_STUDY, StudySettings
from marketsignals.sources.scratch import materialize
from marketsignals.sources.tables import write_table

_PARAM_NAMES = ("max_ngram", "max_terms", "components")


@dataclass(frozen=True)
class TextGrid:
    """Candidate values for each text hyperparameter."""

    max_ngram: Sequence[int] = (1, 2)
    max_terms: Sequence[int] = (300, 600)
    components: Sequence[int] = (5, 10, 20)


DEFAULT_GRID = TextGrid()


def _build_model_spec(max_ngram: int, max_terms: int, n_components: int) -> ModelSpec:
    """Build a ``tfidf_ema`` spec, named after its parameters, on a vocabulary's first ``n_components`` latent features."""
    spec = next(
        spec
        for spec in study.build_news_model_specs("tfidf", components=n_components)
        if spec.sample == "ema"
    )
    vocabulary_features = vocabulary_feature_names((max_ngram, max_terms), n_components)
    rename_map = dict(
        zip(feature_names(n_components), vocabulary_features, strict=True)
    )
    features = tuple(rename_map.get(name, name) for name in spec.features)
    return replace(
        spec, name=f"{max_ngram} {max_terms} {n_components}", features=features
    )


def _run_trials(dataset: DataFrame, specs: Sequence[ModelSpec]) -> DataFrame:
    """Return the fitted model and its test and holdout MSE for each symbol and parameter combination."""
    models = materialize(study.fit_models(dataset, specs, scored=True), "models")
    metrics = study.compute_model_metrics(study.extract_predictions(models)).select(
        "symbol", "model", "test_mse", "holdout_mse"
    )
    trials = models.drop("predictions").join(metrics, ["symbol", "model"], "left")
    renamed_coefficients = transform_keys(
        "coefficients", lambda name, _: substring_index(name, VOCABULARY_SEPARATOR, 1)
    )
    trials = trials.withColumn("coefficients", renamed_coefficients)
    return trials.withColumns(
        {
            name: split("model", " ")[index].cast("int")
            for index, name in enumerate(_PARAM_NAMES)
        }
    )


def tune_text_settings(
    bars: DataFrame,
    news: DataFrame,
    stop_words: Sequence[str],
    output: str,
    grid: TextGrid = DEFAULT_GRID,
    settings: StudySettings = DEFAULT_STUDY,
) -> DataFrame:
    """Evaluate every combination in ``grid`` for each symbol, and write the best one with its coefficients.

    Term counts and price features are computed once, regardless of the grid size.
    """
    vocabularies = sorted(set(product(grid.max_ngram, grid.max_terms)))
    text_settings = [
        replace(
            settings.text,
            ngrams=(1, max_ngram),
            max_terms=max_terms,
            components=max(grid.components),
        )
        for max_ngram, max_terms in vocabularies
    ]
    daily_features = daily_text_features(
        SymbolMatrices(news, stop_words, text_settings[-1], per_length=True),
        vocabularies,
    )
    # Splits depend only on prices, so join the news afterwards to keep its many columns out of the window operations.
    dataset = join_daily_news(
        study.study_rows(bars, settings=settings),
        daily_features.filter(settings.period.contains("news_date")),
    )
    specs = [
        _build_model_spec(*vocabulary, count)
        for vocabulary in vocabularies
        for count in sorted(set(grid.components))
    ]
    trials = materialize(
        study.flag_best_trial(_run_trials(dataset, specs), _PARAM_NAMES[::-1]), "trials"
    )
    write_table(
        trials.filter("is_chosen").select(
            "symbol", *_PARAM_NAMES, "intercept", "coefficients"
        ),
        output,
    )
    return trials.select(
        "symbol", *_PARAM_NAMES, "test_mse", "holdout_mse", "is_chosen"
    )
