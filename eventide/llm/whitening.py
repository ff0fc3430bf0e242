"""Whiten vectors: project them on the principal components of all vectors, each scaled to variance one.

Equal vectors are grouped first, with the number of their copies as weight. Sums and covariances are added up
from matrix products that tasks make of weighted, centred vectors; only these tables, whose size depends on the
number of dimensions alone, come to the driver. Each distinct vector is whitened once and joined back to its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.vectors import matrix
from eventide.session import materialize

_LARGEST = float(2**63)


@dataclass(frozen=True)
class Whitening:
    """What whitening a table found: ``rows``, the variance each component explains, and how exact the result is."""

    rows: DataFrame
    count: int
    explained: np.ndarray
    identity_error: float


def _sum_cells(rows: DataFrame, table: Callable[[pa.RecordBatch], np.ndarray], kind: str) -> np.ndarray:
    """Add up the tables that each batch gives, cell by cell; they have one shape and elements of ``kind``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                made = table(batch).ravel()
                total = made if total is None else total + made
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])

    cells = rows.mapInArrow(run, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return np.array([row["value"] for row in cells.orderBy("cell").collect()])


def whiten(rows: DataFrame, vector: str, components: int = 32, weighted: bool = True) -> Whitening:
    """Whiten a column of ``array<long>`` vectors of one length.

    The result's ``rows`` has each input row as ``row`` and the struct ``found``: ``deviation``, the exact sum over
    dimensions of (n * x - S) ** 2 with the fit's n vectors and sums S (NULL if it doesn't fit a long), and
    ``whitened``, up to ``components`` doubles by falling variance. A component's sign is free, but the same for
    all rows. With ``weighted``, each row counts in the fit; else each distinct vector counts once.

    Components whose variance is zero but for rounding can't be scaled and are left out, so a table of equal
    vectors has none. Rows whose vector is NULL stay, with NULL in ``found``; they don't count. An empty table
    gives an empty one. ``identity_error`` is the largest absolute entry of the whitened vectors' covariance
    minus the identity, measured over the vectors as they were whitened.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")
    weight = F.count("*") if weighted else F.first(F.lit(1).cast("long"))
    distinct = rows.where(F.col(f"`{vector}`").isNotNull()).groupBy(F.col(f"`{vector}`").alias("x")).agg(weight.alias("weight"))
    distinct = materialize(distinct, "distinct")

    def sums_of(batch: pa.RecordBatch) -> np.ndarray:
        weights = batch.column("weight").to_numpy()
        return np.concatenate([[weights.sum()], weights @ matrix(batch.column("x"))])

    counted = _sum_cells(distinct, sums_of, "long")
    count, sums = (int(counted[0]), counted[1:]) if len(counted) else (0, np.zeros(0, np.int64))

    def centred(batch: pa.RecordBatch) -> np.ndarray:
        x = matrix(batch.column("x"))
        # Small whole numbers first, so that a common offset costs no digits.
        base = sums // count
        return (x - base) - (sums - base * count) / count

    def products(batch: pa.RecordBatch) -> np.ndarray:
        x = centred(batch)
        return (x * batch.column("weight").to_numpy()[:, None]).T @ x

    size = len(sums)
    covariance = _sum_cells(distinct, products, "double").reshape(size, size) / max(count, 1)
    values, axes = np.linalg.eigh((covariance + covariance.T) / 2)
    order = np.argsort(-values)[:components]
    order = order[values[order] > max(size, 1) * np.finfo(float).eps * np.max(values, initial=0)]
    scale = axes[:, order] / np.sqrt(values[order])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"))
            if not len(x):
                continue
            apart = centred(batch)
            fits = (apart**2).sum(axis=1) * float(count) ** 2 < _LARGEST * 0.999
            exact = (np.where(fits[:, None], x, 0) * count - np.where(fits[:, None], sums, 0)) ** 2
            deviation = pa.array(exact.sum(axis=1), pa.int64(), mask=~fits)
            made = apart @ scale
            ends = np.arange(len(x) + 1, dtype=np.int32) * made.shape[1]
            whitened = pa.ListArray.from_arrays(ends, made.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("x"), batch.column("weight"), deviation, whitened], ["x", "weight", "deviation", "whitened"])

    done = distinct.mapInArrow(project, "x array<long>, weight long, deviation long, whitened array<double>")
    done = materialize(done, "whitened")

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        y = matrix(batch.column("whitened"))
        y = np.hstack([np.ones((len(y), 1)), y])
        return (y * batch.column("weight").to_numpy()[:, None]).T @ y

    error = 0.0
    if len(order):
        table = _sum_cells(done, moments, "double").reshape(len(order) + 1, -1) / count
        error = float(np.abs(table[1:, 1:] - np.outer(table[0, 1:], table[0, 1:]) - np.eye(len(order))).max())
    joined = rows.select(row).join(done, F.col(f"row.`{vector}`") == done["x"], "left")
    found = F.when(F.col("x").isNotNull(), F.struct("deviation", "whitened")).alias("found")
    trace = float(np.trace(covariance))
    return Whitening(joined.select("row", found), count, values[order] / trace if trace else values[order], error)
