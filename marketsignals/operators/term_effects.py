"""Map a model's coefficients on latent text features back to per-term effects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, element_at

from marketsignals.operators import study
from marketsignals.operators.articles import NEWS_DAY_KEY
from marketsignals.operators.latent import (
    daily_text_features,
    feature_names,
    compute_term_loadings,
)
from marketsignals.operators.tfidf import SymbolMatrices, tfidf
from marketsignals.settings import DEFAULT_STUDY
from marketsignals.sources.scratch import materialize


def compute_term_price_effects(bars: DataFrame, matrices: SymbolMatrices) -> DataFrame:
    """For each symbol and term, compute the ``effect`` on the ``tfidf_ema`` predicted close per unit of TF-IDF weight.

    ``holdout_days`` counts the holdout days containing the term, and ``holdout_contribution`` is the term's mean
    contribution across all holdout predictions.
    """
    matrices, components = matrices.stored(), matrices.settings.components
    dataset = study.study_rows(bars, daily_text_features(matrices))
    spec = next(
        spec
        for spec in study.build_news_model_specs("tfidf", components=components)
        if spec.sample == "ema"
    )
    coefficients = array(
        *(col("coefficients")[name] for name in feature_names(components))
    )
    fitted = materialize(study.fit_models(dataset, [spec], scored=True), "models")
    models = fitted.select("symbol", coefficients.alias("slopes"))
    effect = F.sum(col("loading") * element_at("slopes", col("component"))).alias(
        "effect"
    )
    effects = (
        compute_term_loadings(matrices)
        .join(models, "symbol")
        .groupBy("symbol", "term")
        .agg(effect)
    )

    holdout = study.select_holdout_predictions(
        study.extract_predictions(fitted)
    ).selectExpr("symbol", "trade_date AS news_date")
    # Filter before the join: weights outside the holdout period cannot match and would dominate the shuffle.
    weights = tfidf(matrices).filter(DEFAULT_STUDY.holdout.contains("news_date"))
    term_usage = weights.join(holdout, list(NEWS_DAY_KEY)).groupBy("symbol", "term")
    term_usage = term_usage.agg(
        count("*").alias("holdout_days"), F.sum("weight").alias("weight")
    )
    return (
        effects.join(term_usage, ["symbol", "term"], "left")
        .fillna(0, ["holdout_days", "weight"])
        .join(holdout.groupBy("symbol").count(), "symbol", "left")
        .selectExpr(
            "symbol",
            "term",
            "effect",
            "holdout_days",
            "effect * weight / count AS holdout_contribution",
        )
    )
