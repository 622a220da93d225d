"""Conversions between Arrow batches and the small dense matrices that summarise a large table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_matrix(list_array: pa.Array | pa.ChunkedArray, num_columns: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), num_columns)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def to_ragged_lists(lengths: np.ndarray, values: np.ndarray) -> pa.Array:
    """Split ``values`` into an Arrow array of consecutive lists with the given ``lengths``."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def to_sparse_vectors(
    row_indices: np.ndarray,
    col_indices: np.ndarray,
    values: np.ndarray,
    shape: tuple[int, int],
) -> pa.Array:
    """Convert a matrix in coordinate (COO) format to an Arrow array of MLlib sparse vectors, one per row."""
    sort_order = np.argsort(row_indices * shape[1] + col_indices)
    row_lengths = np.bincount(row_indices, minlength=shape[0])
    fields = {
        "type": np.zeros(shape[0], np.int8),
        "size": np.full(shape[0], shape[1], np.int32),
        "indices": to_ragged_lists(
            row_lengths, col_indices[sort_order].astype(np.int32)
        ),
        "values": to_ragged_lists(row_lengths, values[sort_order].astype(float)),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_dense_matrix(vectors: pa.StructArray, num_columns: int) -> np.ndarray:
    """Convert the output of ``to_sparse_vectors`` to a dense matrix with one row per vector."""
    indices = vectors.field("indices")
    values = vectors.field("values")
    matrix = np.zeros((len(vectors), num_columns))
    matrix[indices.value_parent_indices().to_numpy(), indices.flatten().to_numpy()] = (
        values.flatten().to_numpy()
    )
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each non-zero row to unit L2 norm."""
    norms = np.sqrt(np.vecdot(matrix, matrix))[:, None]
    return matrix / np.where(norms > 0, norms, 1)


def sum_batch_matrices(
    df: DataFrame,
    batch_to_matrix: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum ``batch_to_matrix`` over all batches, first within each partition and then with a shuffle on cell index."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(batch_to_matrix, batches), np.zeros(shape))
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    partial_sums = df.mapInArrow(sum_partition, "cell bigint, value double")
    cell_totals = (
        partial_sums.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    return (
        cell_totals["value"].to_numpy().reshape(shape)
        if cell_totals.num_rows
        else np.zeros(shape)
    )
