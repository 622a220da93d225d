"""Map-side counting of terms (word n-grams) in one Arrow batch of texts.

A text has about twice as many terms as words, and most occur in it once. Exploding them into rows would build
and hash a string for each. Instead, words are dictionary-encoded and n-grams are counted as integers,
so only distinct terms are decoded to strings. Spark groups the texts beforehand and merges the counts afterwards.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MIN_WORD_LENGTH = 2

_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class SparseTermCounts:
    """A sparse count matrix in COO format: term ``columns[i]`` occurs ``counts[i]`` times in row ``rows[i]``.

    Entries are sorted by term and then by row. ``spellings`` holds each term's indices into ``words``, padded with -1.
    """

    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray
    words: pa.Array
    spellings: np.ndarray

    def totals(self) -> np.ndarray:
        """Return each term's total count over all rows."""
        return np.bincount(self.columns, self.counts).astype(np.int64)

    def terms(self, selection: np.ndarray | slice = slice(None)) -> pa.Array:
        """Decode the selected terms (all by default) to strings."""
        parts = (
            self.words.take(pa.array(word_ids, mask=word_ids < 0))
            for word_ids in self.spellings[selection].T
        )
        return pc.binary_join_element_wise(*parts, " ", null_handling="skip")


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first entry of each run of equal values."""
    starts = np.ones(len(values), dtype=bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with a few megabytes of ``text`` to bound worker memory."""
    for batch in batches:
        cumulative_bytes = np.cumsum(pc.binary_length(batch["text"]).to_numpy())
        starts = np.flatnonzero(is_run_start(cumulative_bytes // _SLICE_BYTES))
        for start, stop in pairwise([*starts, batch.num_rows]):
            yield batch[start:stop]


def count_terms(
    texts: pa.Array, stop_words: Sequence[str], ngram_range: tuple[int, int]
) -> SparseTermCounts:
    """Count the terms in texts preprocessed by ``normalize_words``, with one matrix row per text.

    Stop words and single characters are removed before n-grams are formed. A term never spans two texts.
    """
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    dictionary = encoded.dictionary.cast(pa.string())
    is_stop_word = pc.is_in(dictionary, pa.array(stop_words, pa.string()))
    words = dictionary.filter(
        pc.and_not(
            pc.greater_equal(pc.utf8_length(dictionary), MIN_WORD_LENGTH), is_stop_word
        )
    )
    word_ids = (
        pc.index_in(dictionary, words)
        .fill_null(-1)
        .to_numpy()[encoded.indices.to_numpy()]
    )
    word_ids, text_ids = (
        word_ids[word_ids >= 0],
        tokens.value_parent_indices().to_numpy()[word_ids >= 0],
    )

    # Pack each n-gram occurrence into one integer: its prefix ID (all words but the last), last word ID and row index.
    min_n, max_n = ngram_range
    prefixes = np.empty((1, 0), np.int64)
    prefix_ids = np.zeros(len(word_ids), np.int64)
    results = []
    for n in range(1, max_n + 1):
        last_word_ids = word_ids[n - 1 :]
        last_text_ids = text_ids[n - 1 :]
        codes = prefix_ids[: len(last_word_ids)] * len(words) + last_word_ids
        if n >= min_n:
            occurrences = (codes * len(texts) + last_text_ids)[
                last_text_ids == text_ids[: len(codes)]
            ]
            entries, counts = np.unique(occurrences, return_counts=True)
            term_codes, row_indices = np.divmod(entries, len(texts))
            is_new_term = is_run_start(term_codes)
            decoded = _decode_ngrams(term_codes[is_new_term], prefixes, len(words))
            padded = np.pad(decoded, ((0, 0), (0, max_n - n)), constant_values=-1)
            results.append((row_indices, is_new_term, counts, padded))
        if n < max_n:
            unique_codes, prefix_ids = (
                np.unique_inverse(codes) if n > 1 else (np.arange(len(words)), codes)
            )
            prefixes = _decode_ngrams(unique_codes, prefixes, len(words))
    row_indices, is_new_term, counts, padded = map(
        np.concatenate, zip(*results, strict=True)
    )
    return SparseTermCounts(
        row_indices, np.cumsum(is_new_term) - 1, counts, words, padded
    )


def _decode_ngrams(codes: np.ndarray, prefixes: np.ndarray, n_words: int) -> np.ndarray:
    prefix_ids, last_word_ids = np.divmod(codes, n_words)
    return np.column_stack([prefixes[prefix_ids], last_word_ids])
