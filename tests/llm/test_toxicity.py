import random
import tracemalloc
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marketsignals.llm import block_max
from marketsignals.llm.arrays import SparseRows, to_lists
from marketsignals.llm.block_max import BlockMaxIndex
from marketsignals.llm.toxicity import (
    ToxicityModel,
    ToxicitySettings,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpora import collect_by_id, make_documents_df, edge_case_rows, words
from tests.support import make_df, values

# Synthetic insults.
INSULTS = ["grumph", "snarg", "blort", "fizzwit"]
LABELS_SCHEMA = "doc_id long, toxic int"


def is_toxic(doc_id):
    return doc_id % 7 == 0


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    token_lists = [words(rng, rng.randint(20, 300)) for _ in range(700)]
    for doc_id, tokens in enumerate(token_lists):
        tokens += rng.choices(INSULTS, k=is_toxic(doc_id) * (2 + len(tokens) // 60))
        rng.shuffle(tokens)
    return list(enumerate(map(" ".join, token_lists)))


@pytest.fixture(scope="module")
def model(spark, rows):
    labels = [
        *((doc_id, int(is_toxic(doc_id))) for doc_id in range(500)),
        (0, 0),
        (None, 1),
        (600, None),
        (9000, 0),
    ]
    docs_df = make_documents_df(spark, [*rows, *edge_case_rows()])
    return fit_toxicity_model(
        docs_df,
        make_df(spark, LABELS_SCHEMA, labels),
        ToxicitySettings(max_examples=400),
    )


def to_dense(vectors, num_columns):
    matrix = np.zeros((len(vectors.lengths), num_columns))
    matrix[np.repeat(np.arange(len(matrix)), vectors.lengths), vectors.columns] = (
        vectors.values
    )
    return matrix


@pytest.mark.parametrize("k", [1, 10, 999])
def test_block_max_search_matches_brute_force_with_ties(k):
    rng = np.random.default_rng(k)
    matrix = rng.integers(1, 4, (330, 12)) * (rng.random((330, 12)) < 0.2) / 4
    index = BlockMaxIndex(
        SparseRows(matrix.nonzero()[1], matrix[matrix > 0], (matrix > 0).sum(axis=1)),
        12,
        4,
    )
    for query in matrix[:60]:
        dot_products = matrix @ query
        expected = np.argsort(-dot_products, kind="stable")[
            : min(k, np.count_nonzero(dot_products))
        ]
        top_ids, scores = index.nearest(np.flatnonzero(query), query[query > 0], k)
        assert (top_ids.tolist(), scores.tolist()) == (
            expected.tolist(),
            dot_products[expected].tolist(),
        )


def test_block_max_search_matches_brute_force_with_skewed_posting_lists():
    rng = np.random.default_rng(0)
    matrix = (
        rng.integers(1, 4, (330, 60))
        * (rng.random((330, 60)) < np.geomspace(0.003, 1, 60))
        / 4
    )
    index = BlockMaxIndex(
        SparseRows(matrix.nonzero()[1], matrix[matrix > 0], (matrix > 0).sum(axis=1)),
        60,
        4,
    )
    for query in matrix:
        top_ids, _ = index.nearest(np.flatnonzero(query), query[query > 0], 10)
        assert (
            top_ids.tolist()
            == np.argsort(-(matrix @ query), kind="stable")[:10].tolist()
        )


def test_block_max_search_is_exact_while_skipping_low_weight_posting_lists(monkeypatch):
    rng = np.random.default_rng(1)
    matrix = (
        rng.random((900, 200))
        * (rng.random((900, 200)) < 0.3)
        * np.geomspace(1e-7, 0.2, 200)
    )
    matrix[:, -1] = 1
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    index = BlockMaxIndex(
        SparseRows(matrix.nonzero()[1], matrix[matrix > 0], (matrix > 0).sum(axis=1)),
        200,
        4,
    )
    scan_counts, original_score = [], index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda *args: scan_counts.append(len(set(args[1]))) or original_score(*args),
    )
    for query in matrix[:200]:
        top_ids, scores = index.nearest(np.flatnonzero(query), query[query > 0], 10)
        assert (
            top_ids.tolist()
            == np.argsort(-(matrix @ query), kind="stable")[:10].tolist()
        )
        np.testing.assert_allclose(scores, matrix[top_ids] @ query, rtol=1e-14)
        assert scan_counts[-1] < np.count_nonzero(query) / 2


def make_model(counts, term_weights):
    """Return a model with one non-toxic entry per row of a term-count matrix, and the entries' unit vectors."""
    lengths = (counts > 0).sum(axis=1)
    ids = np.arange(len(counts))
    buffer = pa.BufferOutputStream()
    nonzeros = {"terms": counts.nonzero()[1], "counts": counts[counts > 0]}
    pq.write_table(
        pa.table(
            {
                name: to_lists(nonzeros[name].astype(np.int32), lengths)
                for name in nonzeros
            }
        ),
        buffer,
    )
    vocabulary = pa.array([f"word{term}" for term in range(len(term_weights) - 1)])
    entries = (
        buffer.getvalue().to_pybytes(),
        ids,
        np.zeros(len(ids)),
        np.ones(len(ids), np.int64),
    )
    vectors = np.sqrt(counts) * term_weights
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1e-300)
    return (
        ToxicityModel(ToxicitySettings(), vocabulary, term_weights, *entries),
        vectors,
    )


def test_index_build_and_search_use_bounded_memory_per_nonzero():
    rng = np.random.default_rng(2)
    counts = rng.integers(1, 9, (20_000, 400)) * (rng.random((20_000, 400)) < 0.4)
    counts[:, -1] = 500
    # Word weights are negligible relative to the background term, so every entry is a top-k candidate.
    fitted, vectors = make_model(counts, np.append(np.full(399, 1e-9), 0.3))
    tracemalloc.start()
    try:
        top_ids, _ = fitted.index.nearest(
            np.flatnonzero(counts[0]), vectors[0][counts[0] > 0], 15
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(top_ids) == 15
    assert peak_bytes / np.count_nonzero(counts) < 16


def test_term_count_index_matches_brute_force_with_empty_entries_and_large_counts():
    rng = np.random.default_rng(3)
    counts = rng.integers(1, 9, (5_000, 300)) * (
        rng.random((5_000, 300)) < np.geomspace(0.002, 1, 300)
    )
    counts[:, -1] = rng.integers(100, 250, 5_000)
    counts[[0, 701, -1]], counts[1_000, -1], counts[4_000, -2:] = 0, 300, 70_000
    fitted, vectors = make_model(counts, np.append(np.geomspace(9, 1e-6, 299), 0.3))
    for query in vectors[50::50]:
        top_ids, scores = fitted.index.nearest(
            np.flatnonzero(query), query[query > 0], 15
        )
        np.testing.assert_allclose(
            scores, np.sort(vectors @ query)[::-1][:15], rtol=1e-14
        )
        np.testing.assert_allclose(scores, vectors[top_ids] @ query, rtol=1e-14)
    top_ids, scores = fitted.index.nearest(
        np.flatnonzero(counts[1]), vectors[1][counts[1] > 0], len(counts)
    )
    assert sorted(top_ids) == np.flatnonzero(counts.any(axis=1)).tolist()
    np.testing.assert_allclose(scores, vectors[top_ids] @ vectors[1], rtol=1e-14)


def to_sparse(matrix):
    return SparseRows(matrix.nonzero()[1], matrix[matrix > 0], (matrix > 0).sum(axis=1))


@pytest.mark.parametrize("k", [0, 1, 10, 999])
@pytest.mark.parametrize("cells", [200, 20_000])
def test_batch_search_matches_brute_force(monkeypatch, k, cells):
    monkeypatch.setattr(block_max, "_PIECE_CELLS", cells)
    monkeypatch.setattr(block_max, "_GROUP_CELLS", 16 * cells)
    monkeypatch.setattr(block_max, "_FEW_CONTENDERS", 0)
    rng = np.random.default_rng(k)
    matrix = rng.integers(1, 4, (450, 60)) * (
        rng.random((450, 60)) < np.geomspace(0.003, 0.9, 60)
    )
    # Scaling by powers of two keeps the dot products exact in floating point, so ties are exact too.
    matrix = matrix / 2.0 ** np.append(rng.integers(0, 20, 59), 0)
    matrix[[0, 320, 400, -1]], matrix[100:130] = 0, matrix[310]
    indexed, queries = matrix[:330], matrix[300:]
    results = BlockMaxIndex(to_sparse(indexed), 60, 4).nearest_to_each(
        to_sparse(queries), k
    )
    for dot_products, (top_ids, scores) in zip(
        queries @ indexed.T, results, strict=True
    ):
        expected = np.argsort(-dot_products, kind="stable")[
            : min(k, np.count_nonzero(dot_products))
        ]
        assert (top_ids.tolist(), scores.tolist()) == (
            expected.tolist(),
            dot_products[expected].tolist(),
        )


def test_index_scans_are_shared_across_a_batch(monkeypatch):
    rng = np.random.default_rng(4)
    counts = rng.integers(1, 9, (5_000, 65)) * (rng.random((5_000, 65)) < 0.2)
    counts[:, -1] = counts[:, :-1].sum(axis=1)
    vocabulary = ["".join(letters) for letters in product("abcdefgh", repeat=2)]
    fitted, _ = make_model(counts, np.append(np.geomspace(9, 0.01, 64), 0.3))
    fitted = replace(fitted, vocabulary=pa.array(vocabulary))
    score_calls = []
    original_score = fitted.index._score
    monkeypatch.setattr(
        fitted.index,
        "_score",
        lambda *args: score_calls.append(1) or original_score(*args),
    )
    results = fitted._judge(
        pa.array([" ".join(np.repeat(vocabulary, row[:-1])) for row in counts[:500]])
    )
    assert [
        result["neighbours"][0]["doc_id"] for result in results.to_pylist()
    ] == list(range(500))
    assert len(score_calls) < 50


def test_classifies_held_out_documents_with_correct_terms_and_neighbours(
    spark, rows, model
):
    results = collect_by_id(
        score_toxicity(make_documents_df(spark, rows[500:]), model),
        "predicted",
        "score",
        "terms",
        "neighbours",
    )
    assert model.examples.sum() <= 400
    assert all(
        predicted == is_toxic(doc_id) for doc_id, (predicted, *_) in results.items()
    )
    assert (
        np.mean(
            [
                (score - is_toxic(doc_id)) ** 2
                for doc_id, (_, score, *_) in results.items()
            ]
        )
        < 0.01
    )

    vectors = to_dense(
        model.vectors(pa.array([text for _, text in rows])), len(model.term_weights)
    )
    indexed = vectors[model.doc_ids[model.doc_ids < 500]]
    for doc_id, (predicted, _, terms, neighbours) in results.items():
        assert bool(set(terms) & set(INSULTS)) == predicted
        assert neighbours[0].cosine == pytest.approx(
            vectors[doc_id] @ vectors[neighbours[0].doc_id]
        )
        assert neighbours[0].cosine == pytest.approx((indexed @ vectors[doc_id]).max())


def test_keeps_edge_case_rows_and_flags_insults_at_end_of_long_document(spark, model):
    docs_df = make_documents_df(
        spark,
        [*edge_case_rows(), (1, edge_case_rows()[5][1] + " GRUMPH, snarg!" * 500)],
    )
    scored_df = score_toxicity(docs_df, model)
    assert values(scored_df, "predicted") == [0] * len(edge_case_rows()) + [1]
    assert [collect_by_id(scored_df, "score")[doc_id] for doc_id in (9000, 9003)] == [
        0,
        0,
    ]
    non_toxic_df = drop_toxic(docs_df, model)
    assert (non_toxic_df.dtypes, non_toxic_df.count()) == (
        docs_df.dtypes,
        len(edge_case_rows()),
    )


def test_scoring_preserves_partitions_and_avoids_eval_python_buffering(
    spark, model, capsys
):
    num_partitions = 2 * spark.sparkContext.defaultParallelism
    docs_df = spark.range(0, num_partitions, 1, num_partitions).selectExpr(
        "concat('page-', id) AS doc_id", "repeat('grumph ', id) AS text"
    )
    scored_df = score_toxicity(docs_df, model)
    scored_df.explain()
    assert "EvalPython" not in capsys.readouterr().out
    assert scored_df.rdd.getNumPartitions() == num_partitions
    expected_df = docs_df.select("doc_id", model.judge("text").alias("verdict")).select(
        "doc_id", "verdict.*"
    )
    assert scored_df.drop("predicted").collect() == expected_df.collect()


def test_vocabulary_includes_thousands_of_rare_insults(spark):
    # Synthetic insults: two per toxic document, each used only once.
    insults = [
        "zz" + "".join(letters) for letters in product("abcdefghijklmnopqr", repeat=3)
    ]
    pairs = list(zip(insults[::2], insults[1::2], strict=True))
    neutral_text = "the weather is mild"
    texts = [f"{neutral_text} {first} {second}" for first, second in pairs] + [
        neutral_text
    ] * (2 * len(pairs))
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(doc_id < len(pairs))) for doc_id in range(len(texts))],
    )
    fitted = fit_toxicity_model(
        make_documents_df(spark, list(enumerate(texts))),
        labels_df,
        ToxicitySettings(min_significance=1),
    )
    assert fitted.vocabulary.to_pylist() == insults
    results = collect_by_id(
        score_toxicity(make_documents_df(spark, [(1, f"you {insults[-1]}")]), fitted),
        "terms",
        "neighbours",
    )
    assert (results[1][0], results[1][1][0].doc_id) == (insults[-1:], len(pairs) - 1)


def fit_model(spark, texts_and_labels, settings=ToxicitySettings()):
    texts, labels = zip(*texts_and_labels, strict=True)
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    return fit_toxicity_model(
        docs_df, make_df(spark, LABELS_SCHEMA, list(enumerate(labels))), settings
    )


def make_text_with_insults(rng, insults, num_words=60):
    return " ".join([*words(rng, num_words), *insults])


def test_detects_isolated_insult_that_only_cooccurred_with_stronger_ones_in_training(
    spark,
):
    rng = random.Random(3)
    toxic_examples = [
        (make_text_with_insults(rng, INSULTS[:2] + ["blort"] * 2 * (i < 14)), 1)
        for i in range(40)
    ]
    fitted = fit_model(
        spark,
        [*toxic_examples, *((make_text_with_insults(rng, []), 0) for _ in range(200))],
    )
    docs_df = make_documents_df(
        spark,
        [
            (1, make_text_with_insults(rng, ["blort"] * 6)),
            (2, make_text_with_insults(rng, [])),
        ],
    )
    assert collect_by_id(score_toxicity(docs_df, fitted), "predicted") == {1: 1, 2: 0}


def test_low_support_term_is_retained_with_lower_weight(spark):
    rng = random.Random(4)
    toxic_examples = [
        (make_text_with_insults(rng, ["grumph"] + ["snarg"] * (i == 0)), 1)
        for i in range(20)
    ]
    fitted = fit_model(
        spark,
        [*toxic_examples, *((make_text_with_insults(rng, []), 0) for _ in range(100))],
    )
    weights = dict(
        zip(fitted.vocabulary.to_pylist(), fitted.term_weights[:-1], strict=True)
    )
    assert 0 < weights.get("snarg", 0) < weights["grumph"]


def test_duplicates_of_long_toxic_document_do_not_reduce_held_out_recall(spark):
    rng = random.Random(5)
    labelled = [
        (make_text_with_insults(rng, [insult] * 3), 1) for insult in INSULTS * 6
    ]
    labelled += [(make_text_with_insults(rng, []), 0) for _ in range(176)]
    duplicate = (" ".join(words(rng, 1500, "bb") + ["vrunk"] * 30), 1)
    held_out = [make_text_with_insults(rng, [insult] * 3) for insult in INSULTS * 3] + [
        make_text_with_insults(rng, []) for _ in range(20)
    ]
    baseline_model, duplicates_model = (
        fit_model(spark, labelled + [duplicate] * copies)
        for copies in (1, len(labelled) // 2)
    )
    predictions = collect_by_id(
        score_toxicity(
            make_documents_df(spark, list(enumerate(held_out))), duplicates_model
        ),
        "predicted",
    )
    assert predictions == {doc_id: int(doc_id < 12) for doc_id in range(len(held_out))}
    assert duplicates_model.vocabulary.equals(baseline_model.vocabulary)
    assert duplicates_model.examples.sum() == len(labelled) + 1


def test_fit_raises_when_examples_exceed_byte_limit(spark):
    with pytest.raises(ValueError, match="max_example_bytes"):
        fit_model(
            spark,
            [("ka grumph", 1), ("ka lo", 0)],
            ToxicitySettings(max_example_bytes=12),
        )


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([(1, 0), (2, 0)], 0), ([(1, 1), (2, 1)], 1)]
)
def test_handles_empty_or_single_class_labels(spark, rows, labels, predicted):
    docs_df = make_documents_df(spark, rows[:5])
    scored_df = score_toxicity(
        docs_df, fit_toxicity_model(docs_df, make_df(spark, LABELS_SCHEMA, labels))
    )
    assert values(scored_df, "predicted") == [predicted] * 5
