"""Executor-side conversions between Arrow columns and numpy matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def with_positional_names(df: DataFrame) -> DataFrame:
    """Rename columns by position for ``batch_to_matrix``; ``mapInArrow`` does not support dots in column names."""
    return df.toDF(*[f"c{i}" for i in range(len(df.columns))])


def batch_to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Stack a batch of numeric columns into a float matrix, converting nulls to NaN."""
    columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    return np.column_stack(columns).astype(float, copy=False)


def list_array_to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return (
        pc.list_flatten(list_array)
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), -1)
    )


def list_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array; the inverse of ``list_array_to_matrix``."""
    return pa.ListArray.from_arrays(
        list_offsets(np.full(len(matrix), matrix.shape[1])), matrix.ravel()
    )


def concat_bytes(binary_array: pa.Array) -> np.ndarray:
    """Concatenate a binary column into one uint8 array. The column must not contain nulls."""
    return np.frombuffer(b"".join(binary_array.to_pylist()), np.uint8)
