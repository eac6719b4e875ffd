"""Helpers for vectorised UDFs and for converting fixed-length array columns between Arrow and NumPy."""

from collections.abc import Callable
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def column_function(return_type: str) -> Callable[[Callable], Callable[..., Column]]:
    """Like ``arrow_udf``, but recreates the UDF on each call so that it never references a stopped SparkContext."""

    def decorator(func: Callable) -> Callable[..., Column]:
        @wraps(func)
        def wrapper(*columns: Column | str) -> Column:
            return F.arrow_udf(func, return_type)(*columns)

        return wrapper

    return decorator


def to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    """Convert an array of non-null lists, each of length ``width``, to a matrix with one row per list."""
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), width)
    )


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array. The inverse of ``to_matrix``."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )
