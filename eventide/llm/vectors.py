"""Vectors of Arrow list columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_whole(vector: str) -> Column:
    """Whether a vector is there and holds finite numbers alone."""
    value = F.col(f"`{vector}`")
    bad = F.exists(value, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    return value.isNotNull() & (F.size(value) > 0) & ~bad


def matrix(column: pa.Array) -> np.ndarray:
    """A list column without NULLs, of lists of one length, as a matrix with a row for each list."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 0))
