"""Quantize embeddings to integer coordinates, so that sums and distances are exact and order-independent."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    col,
    greatest,
    lit,
    size,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from nichemap.models.workers import list_array_to_matrix

# Ensures that the difference between any two coordinates fits in int64.
_MAX_COORDINATE = 2.0**62


@dataclass(frozen=True)
class QuantizationGrid:
    """Quantizes vectors of length `dimensions` as floor(`scale` * x), computed in double precision."""

    dimensions: int
    scale: float

    def usable(self, vector_column: str) -> Column:
        """Return the vector, or null if it has the wrong length or a null, non-finite or out-of-range component."""
        values = col(vector_column)
        # array_contains returns null if the array has a null and no NaN, so null components are rejected too.
        no_nan_or_null = ~array_contains(values, lit(float("nan")).cast("float"))
        max_magnitude = (
            greatest(array_max(values), -array_min(values)).cast("double") * self.scale
        )
        return when(
            (size(values) == self.dimensions)
            & no_nan_or_null
            & (max_magnitude < _MAX_COORDINATE),
            values,
        )

    def points(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Quantize the output of `usable` into a matrix with one row per non-null vector."""
        return np.floor(
            list_array_to_matrix(vectors, self.dimensions).astype(np.float64)
            * self.scale
        ).astype(np.int64)


def widen_if_needed(values: np.ndarray, limit: float) -> np.ndarray:
    """Convert to arbitrary-precision Python integers to avoid overflow if any absolute value exceeds `limit`."""
    return values.astype(object) if np.abs(values).max(initial=0) > limit else values


def restore_nulls(vectors: pa.Array, results: pa.Array) -> pa.Array:
    """Align the `results` for non-null vectors with `vectors`, inserting nulls where the input is null."""
    is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
    return results.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
    exact: bool = False,
) -> np.ndarray:
    """Sum `batch_fn(batch)` over all batches of `df`, as floats or, if `exact`, as arbitrary-precision integers.

    Each task emits one partial sum, which Spark aggregates element-wise. The driver therefore collects a single
    array regardless of the number of tasks.
    """
    dtype = object if exact else np.float64
    schema = pa.schema(
        {"cell": pa.int64(), "total": pa.decimal128(38, 0) if exact else pa.float64()}
    )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(batch_fn, filter(len, batches)), np.zeros(shape, dtype)).ravel()
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            [nonzero_indices, pa.array(total[nonzero_indices], schema[1].type)], schema
        )

    cell_sums = (
        df.mapInArrow(sum_partition, from_arrow_schema(schema))
        .groupBy("cell")
        .sum("total")
        .toArrow()
    )
    total = np.zeros(shape, dtype)
    total.flat[cell_sums[0].to_numpy()] = (
        list(map(int, cell_sums[1].to_pylist())) if exact else cell_sums[1].to_numpy()
    )
    return total
