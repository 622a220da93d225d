"""NumPy helpers for ragged arrays, represented as flat values plus row lengths."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_rows(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based index of each value within its row."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def row_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each row in double precision. Empty rows sum to 0."""
    sums = np.zeros((len(lengths), *values.shape[1:]))
    sums[lengths > 0] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][lengths > 0], dtype=np.float64
    )
    return sums


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate(
            [
                np.ones(min(len(sorted_values), 1), bool),
                sorted_values[1:] != sorted_values[:-1],
            ]
        )
    )


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and row lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def from_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row lengths of an Arrow list column, which must not contain nulls."""
    return np.asarray(pc.list_flatten(column)), np.asarray(
        pc.list_value_length(column)
    ).astype(np.int64)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the SplitMix64 mixing function (Steele, Lea and Flood, 2014)."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class SparseRows(NamedTuple):
    """A row-major sparse matrix, with column indices in ascending order within each row."""

    columns: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    def each(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Iterate over the rows as (column indices, values) pairs."""
        return (
            (self.columns[start:end], self.values[start:end])
            for start, end in pairwise(lengths_to_offsets(self.lengths).tolist())
        )

    def take(self, row_indices: np.ndarray) -> SparseRows:
        """Select rows by index, in the given order."""
        lengths = self.lengths[row_indices]
        value_indices = np.repeat(
            lengths_to_offsets(self.lengths)[row_indices], lengths
        ) + positions_within_rows(lengths)
        return SparseRows(
            self.columns[value_indices], self.values[value_indices], lengths
        )

    def normalised(self, values: np.ndarray) -> SparseRows:
        """Return a matrix with the same sparsity pattern and the given positive ``values``, L2-normalised per row."""
        norms = np.sqrt(row_sums(values * values, self.lengths)).astype(values.dtype)
        return self._replace(values=values / np.repeat(norms, self.lengths))

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a dense vector."""
        return row_sums(weights.take(self.columns) * self.values, self.lengths)


def build_count_matrix(
    row_indices: np.ndarray, column_indices: np.ndarray, n_rows: int, n_columns: int
) -> SparseRows:
    """Build a sparse matrix that counts the occurrences of each (row, column) pair."""
    index_dtype = np.uint32 if n_rows * n_columns < 1 << 32 else np.int64
    flat_indices = row_indices.astype(index_dtype) * index_dtype(
        n_columns
    ) + column_indices.astype(index_dtype, copy=False)
    flat_indices.sort()
    starts = run_starts(flat_indices)
    unique_indices = flat_indices[starts]
    lengths = np.diff(
        np.searchsorted(
            unique_indices,
            np.arange(n_rows + 1, dtype=index_dtype) * index_dtype(n_columns),
        )
    )
    return SparseRows(
        (unique_indices % index_dtype(n_columns)).astype(np.int32),
        np.diff(starts, append=len(flat_indices)),
        lengths,
    )
