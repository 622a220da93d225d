from itertools import islice

import numpy as np
import pytest

from marketsignals.llm.embedding_dedup import (
    EmbeddingSettings,
    group_embedding_duplicates,
    measure_recall,
)
from marketsignals.llm.multi_index import fit_multi_index, normalize_rows
from tests.llm.corpora import collect_by_id, reference_components
from tests.support import make_df, values

SCHEMA = "vec_id long, embedding array<double>, label int"


@pytest.fixture(scope="module")
def vectors():
    """Return pairs straddling the threshold, plus a cluster of exact and near duplicates with a third of the rows."""
    rng = np.random.default_rng(3)
    base = normalize_rows(rng.normal(size=(500, 24)))
    perturbed = base + rng.uniform(0.3, 0.45, (500, 1)) * normalize_rows(
        rng.normal(size=(500, 24))
    )
    cluster = (
        base[0]
        + rng.normal(scale=0.05, size=(500, 24)) * (np.arange(500) % 4 > 0)[:, None]
    )
    return np.concatenate([base, 7 * perturbed, cluster]), np.arange(1500) % 2


def reference_adjacency_matrix(matrix, labels):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )


def make_embeddings_df(spark, matrix, labels):
    rows = zip(range(len(labels)), matrix.tolist(), labels.tolist(), strict=True)
    return make_df(spark, SCHEMA, rows).selectExpr(
        "*", "0 AS node", "0 AS vector", "0 AS n_links"
    )


def test_links_have_no_false_positives_and_high_recall(spark, vectors):
    embeddings_df = make_embeddings_df(spark, *vectors)
    expected = reference_adjacency_matrix(*vectors).sum(axis=1)
    groups_df = group_embedding_duplicates(
        embeddings_df, EmbeddingSettings(cell_size=2, tile_size=24 * 100)
    )
    actual = np.array(
        [n_links for _, n_links in values(groups_df, "vec_id", "n_links")]
    )
    assert (actual <= expected).all()
    assert actual[1:500].sum() >= 0.95 * expected[1:500].sum() > 200
    assert actual[1000:].sum() >= 0.95 * expected[1000:].sum()
    assert measure_recall(embeddings_df, groups_df) == pytest.approx(
        actual[::20].sum() / expected[::20].sum()
    )


def test_single_cell_index_matches_brute_force(spark, vectors):
    adjacency = reference_adjacency_matrix(*vectors)
    components = reference_components(
        range(len(adjacency)), np.argwhere(adjacency).tolist()
    )
    groups_df = group_embedding_duplicates(
        make_embeddings_df(spark, *vectors),
        EmbeddingSettings(max_side=1, tile_size=24 * 200),
    )
    expected = {
        vec_id: (adjacency[vec_id].sum(), min_id, vec_id == min_id)
        for vec_id, min_id in components.items()
    }
    assert collect_by_id(groups_df, "n_links", "component_id", "kept") == expected


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (None, [1.0, 2.0], 1),
        (22, [1.0, 2.0], 2),
    ]
    rows += [
        *[(30, [1.0, 2.0], 1)] * 2,
        (31, [1e300, 2e300], 1),
        (32, [1e-300, 2e-300], 1),
    ]
    rows += [(40, [1.0, 2.0, 0.0], 1), (41, [1.0, 2.0, 0.1], 1), (42, [5.0], 1)]
    groups = values(
        group_embedding_duplicates(make_df(spark, SCHEMA, rows)),
        "vec_id",
        "n_links",
        "component_id",
        "kept",
    )
    assert len(groups) == len(rows)
    assert groups[0] == (None, 0, None, None)
    expected_linked = [
        (30, 3, 30),
        (30, 3, 30),
        (31, 3, 30),
        (32, 3, 30),
        (40, 1, 40),
        (41, 1, 40),
    ]
    assert [row[:3] for row in groups if row[1]] == expected_linked


def test_cells_are_traversed_in_distance_order(vectors):
    unit_vectors = normalize_rows(vectors[0])
    index = fit_multi_index(unit_vectors, 6, 0.93, 0.9)
    centroids = np.array(
        [
            np.concatenate([first, second])
            for first in index.first
            for second in index.second
        ]
    )
    distances = np.linalg.norm(unit_vectors[:50, None] - centroids, axis=2)
    visited_cells = np.column_stack(list(islice(index.traverse(unit_vectors[:50]), 99)))
    np.testing.assert_allclose(
        np.take_along_axis(distances, visited_cells, axis=1), np.sort(distances)
    )
    assert index.probes < fit_multi_index(unit_vectors, 6, 0.93, 0.999).probes < 36
