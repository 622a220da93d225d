"""End-to-end tests of the queries and the corpus pipeline against full data directories."""

import random
from zlib import crc32

import pyarrow as pa
import pytest

import corpus_pipeline
from marketsignals.llm import queries, queries_sql
from marketsignals.sources.tables import table_path
from tests.llm.corpora import make_documents_df, random_text
from tests.support import (
    assert_same_rows,
    data_dir,
    make_df,
    run_sql,
    connect_duckdb,
    values,
)

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
}


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.document_duplicates, queries_sql.DOCUMENT_DUPLICATES),
        (queries.document_likelihoods, queries_sql.UNIGRAM_LIKELIHOODS),
        (queries.url_verdicts, queries_sql.MATCHING_URL_RULES),
    ],
    ids=["duplicates", "likelihoods", "urls"],
)
def test_query_matches_reference_sql(spark, query, statement):
    folder = data_dir("sf0.01")
    connection = connect_duckdb(folder)
    doc_ids = run_sql(connection, "SELECT doc_id FROM documents")["doc_id"].to_pylist()
    connection.register(
        "folds",
        pa.table(
            {
                "doc_id": doc_ids,
                "held_out": [crc32(b"%d" % n) % 7 == 2 for n in doc_ids],
            }
        ),
    )
    expected = run_sql(connection, statement)
    assert_same_rows(query(spark, folder).select(expected.column_names), expected)


def test_document_duplicates_reports_link_counts(spark, tmp_path):
    rng, folder = random.Random(2), str(tmp_path)
    original = random_text(rng, 100)
    texts = [
        original,
        original,
        *(f"{original} end{i}" for i in range(40)),
        random_text(rng, 100),
    ]
    make_documents_df(spark, list(enumerate(texts))).write.parquet(
        table_path(folder, "documents")
    )
    components = values(
        queries.document_duplicates(spark, folder), "doc_id", "component_id", "n_links"
    )
    assert components == [*((doc_id, 0, 41) for doc_id in range(42)), (42, 42, 0)]


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in SCHEMAS.items():
        make_df(spark, schema, []).write.parquet(table_path(folder, name))
    return folder


@pytest.mark.parametrize(
    "query", [*queries.QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_query_returns_no_rows_for_empty_tables(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []


def test_each_stage_removes_only_targeted_documents(spark, tmp_path):
    rng, folder = random.Random(7), str(tmp_path)
    rows = [
        (doc_id, random_text(rng, 120, language), language)
        for doc_id, language in enumerate(["aa", "bb"] * 50)
    ]
    benchmark_text = random_text(rng, 30)
    # "grumph" is a synthetic insult. The last two toxic documents are unlabelled.
    rows += [
        (doc_id, f"{random_text(rng, 80)} grumph grumph", "aa")
        for doc_id in range(100, 114)
    ]
    rows += [(200, None, "aa"), (201, "4 8 15", None)]
    rows += [(300, rows[0][1], None), (301, rows[1][1] + " zu", "bb"), rows[2]]
    rows += [
        (400, f"{random_text(rng, 50)} {benchmark_text}", "aa"),
        (None, random_text(rng, 30_000), None),
    ]
    labels = [(doc_id, None, int(doc_id >= 100)) for doc_id in range(112)]
    make_df(spark, SCHEMAS["labels"], labels).write.parquet(
        table_path(folder, "labels")
    )
    make_df(spark, SCHEMAS["benchmark"], [(1, benchmark_text)]).write.parquet(
        table_path(folder, "benchmark")
    )

    docs_df = make_documents_df(spark, rows)
    removed_ids = []
    for name, stage in corpus_pipeline.STAGES:
        input_ids = set(values(docs_df, "doc_id"))
        input_dtypes = docs_df.dtypes
        stage(spark, docs_df, folder).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        removed_ids.append(input_ids - set(values(docs_df, "doc_id")))
        assert name == "sentencepiece" or docs_df.dtypes == input_dtypes
    assert removed_ids == [{200, 201}, set(range(100, 114)), {300, 301}, {400}, set()]
    assert values(docs_df, "doc_id", "round_trip") == [
        (doc_id, True) for doc_id in [None, *range(100)]
    ]
