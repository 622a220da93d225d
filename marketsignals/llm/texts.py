"""Helpers for processing texts in size-limited slices within a task and splitting them into words or letters."""

from __future__ import annotations

import ctypes
import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import DataType

from marketsignals.llm.arrays import lengths_to_offsets, mix_hash, positions_within_rows

SLICE_BYTES = 2 << 20
COUNTING_SLICE_BYTES = 8 << 20
BATCH_BYTES = 32 << 20
SPACE = ord(" ")

# Fixed overhead added to each text's size, so that slices of empty texts are also bounded.
_BYTES_PER_ROW = 256
_ASCII_LETTERS_ONLY = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else SPACE for byte in range(256)
)


def sanitize_text(text: Column | str) -> Column:
    """Prepare text for all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    column = col(text) if isinstance(text, str) else text
    return make_valid_utf8(coalesce(column.cast("string"), lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the sanitized ``text`` to avoid name collisions with an operator's own columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text("text").alias("text")
    )


def slice_bounds(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of consecutive texts, each about ``slice_bytes`` in size. An oversized text is never split."""
    byte_offsets = lengths_to_offsets(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _BYTES_PER_ROW
    )[:-1]
    slice_starts = np.flatnonzero(
        np.diff(byte_offsets // slice_bytes, prepend=-1)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*slice_starts, len(texts)]))


def row_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices whose ``text`` column is about ``slice_bytes`` in size."""
    return (
        batch[bounds]
        for batch in batches
        for bounds in slice_bounds(batch["text"], slice_bytes)
    )


@contextmanager
def releasing_memory() -> Iterator[None]:
    """Release freed memory to the OS after a block or function, since allocators otherwise stay at peak usage."""
    yield
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that applies ``kernel`` to slices of sanitized texts, expecting one value per text."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with releasing_memory():
            yield from (
                kernel(texts[bounds])
                for texts in batches
                for bounds in slice_bounds(texts, slice_bytes)
            )

    return lambda text: arrow_udf(run, return_type)(sanitize_text(text))


class TokenizedTexts(NamedTuple):
    """The dictionary-encoded words of a slice: distinct words, each occurrence's index, and word counts per text."""

    distinct: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The row index of each word occurrence."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    words = word_lists.flatten()
    lengths = pc.list_value_length(word_lists).to_numpy().astype(np.int64)
    is_word = pc.binary_length(words).to_numpy() > 0
    if not is_word.all():
        lengths[~is_word[lengths_to_offsets(lengths)[:-1]]] = 0
        words = words.filter(pa.array(is_word))
    encoded = words.dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), lengths)


def plain_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase A-Z and split on ASCII whitespace, leaving punctuation attached to words."""
    return split_words(pc.ascii_lower(texts))


def _mask_non_letters(codes: np.ndarray) -> np.ndarray:
    """Replace each code point that is not a Unicode letter or mark with a space."""
    counts = np.bincount(codes)
    lookup_table = np.full(len(counts), SPACE, np.uint32)
    letters = [
        code
        for code in np.flatnonzero(counts).tolist()
        if unicodedata.category(chr(code))[0] in "LM"
    ]
    lookup_table[letters] = letters
    return lookup_table.take(codes)


def letter_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and lengths of the lowercased texts.

    Non-letters are replaced with spaces, and each text is padded with a space at both ends.
    """
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    return _mask_non_letters(codes), np.fromiter(
        map(len, padded), np.int64, len(padded)
    )


def letter_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase runs of letters. Only non-ASCII characters are decoded."""
    data, lengths = utf8_bytes(pc.utf8_lower(texts))
    data = np.frombuffer(bytearray(data).translate(_ASCII_LETTERS_ONLY), np.uint8)
    is_non_ascii = data >= 0x80
    non_ascii = data[is_non_ascii]
    codes = _mask_non_letters(
        np.frombuffer(non_ascii.tobytes().decode().encode("utf-32-le"), np.uint32)
    )
    # In a multi-byte UTF-8 character, the lead byte is at least 0xC0 and continuation bytes are below that.
    non_ascii[(codes == SPACE)[np.cumsum(non_ascii >= 0xC0, dtype=np.int32) - 1]] = (
        SPACE
    )
    data[is_non_ascii] = non_ascii
    masked = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(data)
    )
    return split_words(masked.cast(pa.string()))


def lookup_word_indices(
    words: pa.Array, vocabulary: pa.Array, default: int = -1
) -> np.ndarray:
    """Return the index of each word in ``vocabulary``, or ``default`` if it is not found."""
    return pc.index_in(words, vocabulary.cast(words.type)).fill_null(default).to_numpy()


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and the byte length of each text."""
    binary = texts.cast(pa.large_binary())
    offsets = np.frombuffer(binary.buffers()[1], np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return np.frombuffer(binary.buffers()[2] or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ], np.diff(offsets)


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute 64-bit tabulation hashes of non-empty words. The hashes are deterministic across machines."""
    if not len(words):
        return np.empty(0, np.uint64)
    data, lengths = utf8_bytes(words)
    position_byte_keys = (positions_within_rows(lengths) << 8 | data).view(np.uint64)
    return np.add.reduceat(
        mix_hash(position_byte_keys), lengths_to_offsets(lengths)[:-1]
    )


def count_words(
    docs: DataFrame, tokenize: Callable[[pa.Array], TokenizedTexts]
) -> DataFrame:
    """Return each distinct ``word`` in the ``text`` column with its ``count``.

    Tasks pre-aggregate each batch of texts before the shuffle. That leaves almost nothing for Spark's map-side
    aggregation to merge, so the partial counts are shuffled directly.
    """

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, BATCH_BYTES):
            slices = (tokenize(rows["text"]) for rows in row_slices([batch]))
            counts = [
                pa.table({"word": words.distinct, "count": np.bincount(words.codes)})
                for words in slices
            ]
            merged = (
                pa.concat_tables(counts)
                .group_by("word", use_threads=False)
                .aggregate([("count", "sum")])
            )
            yield from merged.rename_columns(["word", "count"]).to_batches()

    counts_df = docs.select(sanitize_text("text").alias("text")).mapInArrow(
        pre_aggregate, "word string, count long"
    )
    return (
        counts_df.repartition("word").groupBy("word").agg(F.sum("count").alias("count"))
    )
