"""Utilities for broadcasting models to Python workers and converting between matrices and Arrow arrays."""

import pickle
from collections.abc import Callable
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

Loaded = TypeVar("Loaded")


def broadcast_loader(loader: Callable[[], Loaded]) -> Callable[[], Loaded]:
    """Broadcast `loader` and its closure, and return a getter that runs it once per worker and caches the result."""
    broadcast = SparkSession.active().sparkContext.broadcast(
        {"load": cloudpickle.dumps(loader)}
    )

    def get_or_load() -> Loaded:
        cache = broadcast.value
        if "loaded" not in cache:
            cache["loaded"] = pickle.loads(cache["load"])()
            del cache[
                "load"
            ]  # Free the serialized copy so the worker doesn't hold the data twice.
        return cache["loaded"]

    return get_or_load


def downcast_integers(values: np.ndarray) -> np.ndarray:
    """Cast an array to the smallest signed integer type that fits all its values."""
    min_value = int(values.min(initial=0))
    max_value = int(values.max(initial=0))
    return values.astype(np.min_scalar_type(min(min_value, -max_value - 1)))


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def list_array_to_matrix(
    list_array: pa.Array | pa.ChunkedArray, width: int
) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix."""
    return pc.list_flatten(list_array).to_numpy().reshape(-1, width)
