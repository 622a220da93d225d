import random
import struct
from itertools import cycle, islice

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from marketsignals.llm.queries import load_piece_model, piece_model_path
from marketsignals.llm.sentence_pieces import (
    PieceModel,
    decode_ids,
    encode_text,
    tokenize_documents,
)
from tests.llm.corpora import collect_by_id, make_documents_df, edge_case_rows
from tests.support import make_df, values


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=piece_model_path())


@pytest.fixture(scope="module")
def unigram_file():
    """Build a small synthetic unigram model, serialized field by field in the protobuf wire format."""
    rng = random.Random(2)
    pieces = {
        *"▁abé",
        *("".join(rng.choices("▁abé", k=rng.randint(2, 6))) for _ in range(200)),
    }

    def serialize_piece(piece, score, piece_type):
        fields = (
            bytes([0x0A, len(piece.encode())])
            + piece.encode()
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        )
        return bytes([0x0A, len(fields)]) + fields

    keep_whitespace_spec = bytes([0x1A, 2, 0x20, 0])
    entries = [
        serialize_piece(piece, -rng.randrange(1024, 9999) / 1024, 1)
        for piece in sorted(pieces)
    ]
    return b"".join([serialize_piece("<unk>", 0, 2), *entries, keep_whitespace_spec])


@settings(deadline=None)
@given(st.lists(st.text(" abé", max_size=200), min_size=1, max_size=4))
def test_unigram_ids_match_sentencepiece(unigram_file, texts):
    expected = SentencePieceProcessor(model_proto=unigram_file).encode(texts)
    assert PieceModel(unigram_file).encode(pa.array(texts)).to_pylist() == expected


@settings(deadline=None)
@given(st.lists(st.text() | st.text("the rain▁\n."), min_size=1, max_size=4))
def test_batch_encoding_round_trips_and_matches_streaming(model, texts):
    ids = model.encode(pa.array(texts))
    assert model.decode(ids).to_pylist() == texts
    assert ids.to_pylist() == [
        list(model.stream(f" {text}" if text else "")) for text in texts
    ]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8", exclude_characters="▁"))
        | st.text(" aerst-.", max_size=99)
    )
)
def test_bpe_ids_match_sentencepiece(model, library, texts):
    texts = [*texts, " " * 70 + "-" * 70 + "a" * 70]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(
        texts, num_threads=1
    )


def test_stream_emits_ids_incrementally_for_unbounded_input(model):
    consumed = []
    char_stream = (
        consumed.append(character) or character
        for character in cycle("unbrokenstreamofcharacters")
    )
    decoded = model.decode(pa.array([list(islice(model.stream(char_stream), 1000))]))[
        0
    ].as_py()
    assert "".join(consumed).startswith(decoded)
    assert len(consumed) - len(decoded) <= 4 * model.max_length


def test_model_without_byte_fallback_marks_unknown_characters(unigram_file):
    unigram_model = PieceModel(unigram_file)
    assert unigram_model.decode(
        unigram_model.encode(pa.array(["azb"]))
    ).to_pylist() == ["a ⁇ b"]


def test_edge_case_rows_round_trip_and_decode_with_sentencepiece(spark, model, library):
    encoded_df = tokenize_documents(make_documents_df(spark, edge_case_rows()), model)
    assert values(encoded_df, "round_trip") == [True] * len(edge_case_rows())
    results = collect_by_id(encoded_df, "ids", "n_tokens")
    assert results[9000] == results[9001] == ([], 0)
    assert all(
        library.decode(results[doc_id][0]) == text
        for doc_id, text in edge_case_rows()[5:-1]
    )


def test_decodes_token_id_column(spark, model):
    texts_df = make_df(spark, "text string", [("Grüße,  world",), (None,)])
    decoded_df = texts_df.select(
        decode_ids(encode_text("text", model), model).alias("text")
    )
    assert values(decoded_df, "text") == ["", "Grüße,  world"]
    edge_cases_df = make_df(
        spark,
        "id int, ids array<int>",
        [(1, None), (2, [1, 2]), (3, [None, 99_999]), (4, [3 + 0xFF])],
    )
    assert collect_by_id(
        edge_cases_df.withColumn("text", decode_ids("ids", model)), "text"
    ) == {1: "", 2: "", 3: "⁇  ⁇ ", 4: "\ufffd"}
