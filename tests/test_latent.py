"""Tests for latent components and clustering against a dense NumPy SVD of SQL-derived term weights."""

import numpy as np
import pandas as pd
import pytest

from marketsignals.operators import latent
from marketsignals.operators.clustering import cluster_days
from marketsignals.operators.news_joins import daily_news_features
from marketsignals.operators.terms import (
    build_daily_documents,
    compute_monthly_top_terms,
)
from marketsignals.plans import text, text_sql
from tests.builders import make_article, make_news_df
from tests.support import (
    with_edge_case_tables,
    assert_same_rows,
    data_dir,
    parse_date,
    make_df,
    run_sql,
    connect_duckdb,
    values,
)

NEWS_DAY_KEYS = ["symbol", "news_date"]
FEATURES = latent.feature_names()


def reference_svd(matrix: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    _, singular_values, vt = np.linalg.svd(matrix.to_numpy(), full_matrices=False)
    n_components = min(10, (singular_values >= 1e-6).sum())
    components = [
        row * np.sign(row[np.abs(row) >= np.abs(row).max() - 1e-9][0])
        for row in vt[:n_components]
    ]
    return singular_values[:n_components], np.array(components).T


def coordinates(matrix: pd.DataFrame) -> pd.DataFrame:
    projected = matrix @ reference_svd(matrix)[1]
    return (
        projected.set_axis(FEATURES[: projected.shape[1]], axis=1)
        .reindex(columns=FEATURES)
        .reset_index()
    )


def reference_shared_tfidf(term_counts: pd.DataFrame, n_documents: int) -> pd.DataFrame:
    matrix = term_counts.pivot(
        index=NEWS_DAY_KEYS, columns="term", values="term_count"
    ).fillna(0)
    matrix *= np.log((1 + n_documents) / (1 + (matrix > 0).sum())) + 1
    return matrix.div(np.linalg.norm(matrix, axis=1), axis=0)


@pytest.fixture(scope="module")
def matrices(database):
    weights = run_sql(database, text_sql.DAILY_TFIDF).to_pandas()
    return {
        symbol: group.pivot(
            index=NEWS_DAY_KEYS, columns="term", values="weight"
        ).fillna(0)
        for symbol, group in weights.groupby("symbol")
    }


@pytest.fixture(scope="module")
def news_days(database):
    counts_sql = f"SELECT * EXCLUDE (combined_text) FROM ({text_sql.DAILY_NEWS_TEXT}) ORDER BY ALL"
    return run_sql(database, counts_sql).to_pandas()


@with_edge_case_tables
def test_term_loadings_match_reference_svd(spark, tables, matrices):
    expected = [
        (symbol, component_no, term, loading, singular_value)
        for symbol, matrix in matrices.items()
        for singular_values, components in [reference_svd(matrix)]
        for component_no, (singular_value, component) in enumerate(
            zip(singular_values, components.T, strict=True), start=1
        )
        for term, loading in zip(matrix.columns, component, strict=True)
    ]
    loadings_df = text.latent_term_loadings(spark, tables)
    assert_same_rows(loadings_df, pd.DataFrame(expected, columns=loadings_df.columns))


@with_edge_case_tables
def test_daily_features_match_reference_svd(spark, tables, matrices, news_days):
    daily_counts = news_days.assign(
        article_count_lag_1=news_days.groupby("symbol").article_count.shift(
            fill_value=0
        )
    )
    expected = daily_counts.merge(
        pd.concat(map(coordinates, matrices.values())), how="left"
    ).fillna(0)
    assert_same_rows(text.daily_text_features(spark, tables), expected)


def test_features_are_zero_beyond_matrix_rank_and_for_days_without_terms(spark):
    rows = [
        make_article(n, title, f"2023-03-0{n + 1}")
        for n, title in enumerate(["aa bb", "aa bb", "aa bb", "aa bb", "x"])
    ]
    daily_df = daily_news_features(
        make_news_df(spark, [*rows, make_article(9, "y", symbol="B")]), stop_words=[]
    )
    actual = np.array([row[2:] for row in values(daily_df, *NEWS_DAY_KEYS, *FEATURES)])
    np.testing.assert_allclose(actual[:, 0], [1, 1, 1, 1, 0, 0])
    assert not actual[:, 1:].any()


@pytest.fixture(scope="module")
def market_days(database, news_days):
    term_counts = run_sql(database, text_sql.DAILY_TERM_COUNTS).to_pandas()
    top_terms = (
        term_counts.groupby("term")
        .term_count.sum()
        .sort_values(ascending=False, kind="stable")
        .index[:300]
    )
    matrix = reference_shared_tfidf(
        term_counts[term_counts.term.isin(top_terms)], len(news_days)
    )
    return news_days[NEWS_DAY_KEYS].merge(coordinates(matrix), how="left").fillna(0)


@with_edge_case_tables
def test_market_components_match_reference_svd(spark, tables, market_days, tmp_path):
    assert_same_rows(
        text.market_latent_components(spark, tables, str(tmp_path)), market_days
    )
    loadings = np.array(
        values(spark.read.parquet(str(tmp_path / "themes")), "loadings")
    )
    assert loadings.shape == (300, 10)
    np.testing.assert_allclose(loadings.T @ loadings, np.eye(10), atol=1e-9)


@with_edge_case_tables
def test_clusters_converge_and_are_numbered_by_size(
    spark, tables, market_days, tmp_path
):
    assignments = market_days.merge(
        text.cluster_news_days(spark, tables, str(tmp_path)).toArrow().to_pandas()
    )
    assert len(assignments) == len(market_days)
    sizes = assignments.groupby("cluster").size()
    centroids = assignments.groupby("cluster")[FEATURES].mean().to_numpy()
    assert list(sizes.index) == list(range(1, 9))
    assert sizes.is_monotonic_decreasing
    distances = np.linalg.norm(
        assignments[FEATURES].to_numpy()[:, None] - centroids, axis=2
    )
    np.testing.assert_allclose(
        assignments.distance,
        distances[np.arange(len(assignments)), assignments.cluster - 1],
        atol=1e-9,
    )
    assert (distances.min(axis=1) < assignments.distance - 1e-9).mean() <= 0.005
    saved_centroids = values(
        spark.read.parquet(str(tmp_path / "centres")), "cluster", "centre"
    )
    np.testing.assert_allclose(
        [centroid for _, centroid in saved_centroids], centroids, atol=1e-9
    )


@pytest.mark.parametrize("distinct_points", [1, 3, 8])
def test_assigns_one_cluster_per_distinct_point_up_to_k(spark, distinct_points):
    points = [0.0] * 500 + [float(i) for i in range(1, distinct_points)]
    rows = [(f"{i:03}", parse_date("2023-01-01"), x) for i, x in enumerate(points)]
    daily_df = make_df(spark, "symbol string, news_date date, x double", rows)
    clustered_df, _ = cluster_days(daily_df, ["x"])
    assert [
        row[1:] for row in values(clustered_df, "symbol", "cluster", "distance")
    ] == [(x + 1, 0) for x in points]


def test_approx_components_capture_most_energy_of_exact_truncated_svd(spark):
    tables = data_dir("sf0.001")
    database = connect_duckdb(tables)
    term_counts = run_sql(
        database,
        f"FROM ({text_sql.DAILY_TERM_COUNTS}) QUALIFY count(*) OVER (PARTITION BY term) > 1",
    )
    matrix = reference_shared_tfidf(
        term_counts.to_pandas(), run_sql(database, text_sql.DAILY_NEWS_TEXT).num_rows
    )

    actual = text.approx_latent_components(spark, tables).toArrow().to_pandas()
    components = actual.pivot(index="term", columns="component", values="loading")
    assert list(components.index) == list(matrix.columns)
    projection_norms = np.linalg.norm(matrix @ components, axis=0)
    np.testing.assert_allclose(components.T @ components, np.eye(10), atol=1e-6)
    np.testing.assert_allclose(
        actual.groupby("component").singular_value.first(), projection_norms, rtol=1e-4
    )
    assert list(projection_norms) == sorted(projection_norms, reverse=True)
    assert (projection_norms**2).sum() >= 0.98 * (reference_svd(matrix)[0] ** 2).sum()
