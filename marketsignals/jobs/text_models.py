"""Fit and store vocabularies, market-wide themes and news-day clusters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketsignals.operators.clustering import NUM_CLUSTERS, cluster_days
from marketsignals.operators.latent import feature_names
from marketsignals.operators.market_themes import fit_market_themes
from marketsignals.operators.terms import Documents, build_daily_documents
from marketsignals.operators.tfidf import (
    SymbolMatrices,
    apply_vocabulary,
    top_vocabulary,
)
from marketsignals.settings import DEFAULT_STUDY, StudySettings
from marketsignals.sources.tables import write_table


def vectorize_holdout_news(
    news: DataFrame,
    stop_words: Sequence[str],
    output: str,
    settings: StudySettings = DEFAULT_STUDY,
) -> DataFrame:
    """Write each symbol's fit-period ``vocabulary``, and use the saved copy to compute TF-IDF for the holdout news."""
    fit_news, holdout_news = (
        news.filter(period.contains("published_at"))
        for period in (settings.fit, settings.holdout)
    )
    vocabulary = write_table(
        top_vocabulary(SymbolMatrices(fit_news, stop_words, settings.text)),
        f"{output}/vocabulary",
    )
    return apply_vocabulary(
        build_daily_documents(holdout_news, stop_words, settings.text), vocabulary
    )


def learn_market_themes(documents: Documents, output: str) -> DataFrame:
    """Write the shared vocabulary, IDF weights and loadings to ``themes``, and return each news day's theme features."""
    themes, daily_features = fit_market_themes(documents)
    write_table(
        themes.to_table(daily_features.sparkSession).coalesce(1), f"{output}/themes"
    )
    return daily_features


def cluster_news_days(
    documents: Documents, output: str, num_clusters: int = NUM_CLUSTERS, seed: int = 42
) -> DataFrame:
    """Cluster news days in theme space, write the ``themes`` and cluster ``centres``, and return the assignments."""
    assignments, centres = cluster_days(
        learn_market_themes(documents, output), feature_names(), num_clusters, seed
    )
    write_table(centres, f"{output}/centres")
    return assignments
