import random
import re
import unicodedata
import zlib
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from marketsignals.llm import texts
from marketsignals.llm.components import connected_components
from marketsignals.llm.sampling import sample_rows, collect_sample, in_fold
from marketsignals.llm.tiles import search_tiles
from tests.llm.corpora import collect_by_id, reference_components
from tests.support import make_df, values


@settings(deadline=None)
@given(
    st.lists(
        st.text("aBÉé1. \t\n\x0b\x0c\r\x1c\x85\u00a0🚀", max_size=12),
        min_size=1,
        max_size=5,
    )
)
def test_plain_words_splits_only_on_ascii_whitespace(documents):
    words = texts.plain_words(pa.array(documents, pa.string()))
    expected = [
        re.findall(r"[^\x20\x09-\x0D]+", text.replace("B", "b")) for text in documents
    ]
    assert words.lengths.tolist() == list(map(len, expected))
    assert words.distinct.take(words.codes).to_pylist() == [
        word for tokens in expected for word in tokens
    ]
    assert len(set(texts.hash_words(words.distinct).tolist())) == len(words.distinct)


@settings(deadline=None)
@given(
    st.lists(
        st.text("aZÉßȺ\u0301字𐐀1_@[. \0\n\x7f\x85\u00a0×—🚀", max_size=12), max_size=5
    )
)
def test_letter_words_splits_on_everything_except_unicode_letters_and_marks(documents):
    words = texts.letter_words(pa.array(["sliced — off", *documents], pa.string())[1:])
    normalized = [
        "".join(c if unicodedata.category(c)[0] in "LM" else " " for c in text.lower())
        for text in documents
    ]
    assert words.lengths.tolist() == [len(text.split()) for text in normalized]
    assert words.distinct.take(words.codes).to_pylist() == " ".join(normalized).split()


def test_slice_bounds_covers_all_texts_without_splitting_any():
    documents = pa.array(["a" * 5000, "", "b" * 100, "c" * 700, "d" * 700, ""])
    slices = [
        documents[bounds].to_pylist() for bounds in texts.slice_bounds(documents, 1000)
    ]
    assert len(slices) > 2
    assert [text for chunk in slices for text in chunk] == documents.to_pylist()


def test_invalid_utf8_is_replaced(spark):
    # The bytes are deliberately invalid UTF-8.
    invalid_df = spark.sql("SELECT string(X'6162FF2063') AS text")
    assert values(texts.count_words(invalid_df, texts.plain_words), "word") == [
        "ab\ufffd",
        "c",
    ]


def test_folds_are_assigned_by_crc32_of_id(spark):
    ids_df = make_df(
        spark, "doc_id long", [(doc_id,) for doc_id in [*range(-5, 30), None]]
    )
    expected = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in range(-5, 30)
    }
    assert collect_by_id(
        ids_df.withColumn("held", in_fold(2, of=7)), "held"
    ) == expected | {None: False}


def test_sample_is_bounded_includes_rare_classes_and_is_independent_of_partitioning(
    spark,
):
    def sample_ids(num_partitions, max_bytes):
        sampled_df = sample_rows(
            spark.range(0, 5000, 1, num_partitions), ["id"], 100, col("id") < 10
        )
        return collect_sample(sampled_df, 100, lit(8), max_bytes)["id"].to_pylist()

    assert sample_ids(1, 10_000) == sample_ids(7, 10_000)
    assert set(range(10)) < set(sample_ids(3, 10_000))
    assert len(sample_ids(3, 80)) == 10


@pytest.mark.parametrize("max_edges", [1000, 40])
def test_connected_components_of_chain_star_and_pairs(spark, max_edges):
    nodes = random.Random(1).sample(range(-500, 500), 220)
    edges = [
        *pairwise(nodes[:100]),
        *((nodes[100], n) for n in nodes[101:200]),
        *list(pairwise(nodes[200:]))[::2],
    ]
    components_df = connected_components(
        make_df(spark, "node long, other long", [*edges, *edges[:5]]), max_edges
    )
    assert collect_by_id(components_df, "component") == reference_components(
        nodes, edges
    )


def test_skewed_shard_is_split_into_bounded_tiles_covering_each_pair_once(spark):
    df = spark.range(900).selectExpr(
        "IF(id < 600, 0, id % 10 + 1) AS shard", "id AS node", "1 AS size"
    )

    def count_tile_rows(indexed, queries):
        return pa.table({"indexed": [indexed.num_rows], "queries": [queries.num_rows]})

    result_df = search_tiles(
        df,
        df.filter("node % 2 = 0"),
        count_tile_rows,
        "indexed long, queries long",
        100,
    )
    tile_sizes = values(result_df, "indexed", "queries")
    assert max(map(max, tile_sizes)) < 150
    assert (
        sum(num_indexed * num_queries for num_indexed, num_queries in tile_sizes)
        == 600 * 300 + 5 * 30 * 30
    )
