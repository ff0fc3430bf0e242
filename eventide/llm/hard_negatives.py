"""Mine hard negatives: for an anchor and each of its positives, the most similar rows of other labels in a window.

A positive's score sets the window: negatives score between two percentages of it. The windows of one anchor overlap,
so each is not searched alone. Their upper limits cut the scores into disjoint slots; tasks keep the best rows of each
slot, and merging the slots from the lowest up gives the best rows below every limit at once.

Scores come from matrix products over a grid: blocks of anchors meet chunks of rows, and no task holds more than one
block of anchors with its best rows, whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.vectors import matrix
from eventide.session import materialize

ANCHORS_PER_BLOCK = 4096
ROWS_PER_CHUNK = 65_536
_STEP = 1024
_NONE = np.iinfo(np.int64).min + 1
_LAST = np.iinfo(np.int64).max


class _Best:
    """The best rows of each slot for a block of anchors."""

    def __init__(self, keep: int, same_label: bool):
        self.keep, self.same_label = keep, same_label
        self.keys = np.zeros(0, np.int64)

    def start(self, keys: np.ndarray, labels: np.ndarray, vectors: np.ndarray, limits: np.ndarray) -> None:
        """Take the anchors; ``limits`` holds each one's falling upper limits."""
        self.keys, self.labels, self.vectors = keys, labels, vectors.astype(np.float64)
        self.limits = np.hstack([limits, np.full((len(keys), 1), _NONE)])
        shape = (len(keys), limits.shape[1], self.keep)
        self.scores, self.rows = np.full(shape, _NONE), np.full(shape, _LAST)

    def add(self, keys: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Score rows, sorted by key, and keep the best; equal scores go by the smaller key."""
        longest = np.linalg.norm(self.vectors, axis=1).max() * np.linalg.norm(vectors.astype(np.float64), axis=1).max()
        if longest >= 2.0**52:
            raise ValueError("inner products must stay below 2**52 to be exact")
        scores = (self.vectors @ vectors.T.astype(np.float64)).astype(np.int64)
        fits = (self.labels[:, None] == labels) == self.same_label
        fits &= self.keys[:, None] != keys
        order = scores * _STEP + np.arange(_STEP - 1, _STEP - 1 - len(keys), -1)
        for slot in range(self.scores.shape[1]):
            inside = fits & (scores <= self.limits[:, slot, None]) & (scores > self.limits[:, slot + 1, None])
            if not inside.any():
                continue
            ranked = np.where(inside, order, _NONE)
            keep = min(self.keep, len(keys))
            top = np.argpartition(ranked, len(keys) - keep, axis=1)[:, len(keys) - keep :]
            there = np.take_along_axis(inside, top, 1)
            found = np.hstack([self.scores[:, slot], np.where(there, np.take_along_axis(scores, top, 1), _NONE)])
            names = np.hstack([self.rows[:, slot], np.where(there, keys[top], _LAST)])
            best = np.lexsort((names, -found), axis=-1)[:, : self.keep]
            self.scores[:, slot] = np.take_along_axis(found, best, 1)
            self.rows[:, slot] = np.take_along_axis(names, best, 1)

    def result(self) -> Iterator[pa.RecordBatch]:
        if len(self.keys):
            anchor, slot, place = np.nonzero(self.scores != _NONE)
            columns = [self.keys[anchor], slot, self.scores[anchor, slot, place], self.rows[anchor, slot, place]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor", "slot", "score", "key"])
        self.keys = np.zeros(0, np.int64)


def _best_per_slot(anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], keep: int, same_label: bool) -> DataFrame:
    """The ``keep`` best rows of each anchor's slots, with columns ``anchor``, ``slot``, ``score`` and ``key``."""
    # A fixed share of chunks keeps small tables spread over tasks as well.
    blocks, chunks = -(-sizes[0] // ANCHORS_PER_BLOCK), 32 + sizes[1] // ROWS_PER_CHUNK

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, cell, waiting = _Best(keep, same_label), None, []
        for batch in batches:
            place = batch.column("block").to_numpy() * chunks + batch.column("chunk").to_numpy()
            is_row = batch.column("limits").is_null().to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((np.diff(place) != 0) | (np.diff(is_row.astype(int)) != 0)) + 1
            for low, high in zip([0, *edges], [*edges, len(place)], strict=True):
                if low == high:
                    continue
                if place[low] != cell:
                    yield from best.result()
                    cell, waiting = place[low], []
                part = batch.slice(low, high - low)
                values = [part.column("key").to_numpy(), part.column("label").to_numpy(), matrix(part.column("vector"))]
                if not is_row[low]:
                    waiting.append([*values, matrix(part.column("limits"))])
                    continue
                if waiting:
                    best.start(*(np.concatenate(side) for side in zip(*waiting, strict=True)))
                    waiting = []
                if len(best.keys):
                    for at in range(0, high - low, _STEP):
                        best.add(*(side[at : at + _STEP] for side in values))
        yield from best.result()

    def numbers(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(max(count, 1) - 1)))

    left = anchors.withColumn("block", F.pmod(F.hash("key"), F.lit(max(blocks, 1)))).withColumn("chunk", numbers(chunks))
    right = rows.withColumn("chunk", F.pmod(F.hash("key"), F.lit(chunks))).withColumn("block", numbers(blocks))
    cells = left.unionByName(right.withColumn("limits", F.lit(None).cast("array<long>")))
    cells = cells.repartition(max(blocks, 1) * chunks, "block", "chunk").sortWithinPartitions(
        "block", "chunk", F.col("limits").isNull(), "key"
    )
    found = cells.mapInArrow(run, "anchor long, slot long, score long, key long")
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "key")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
) -> DataFrame:
    """Return ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``vector`` is an ``array<long>`` of one length: whole numbers make inner products exact and ties certain. An
    anchor's positives are the ``positives`` other rows of its label with the highest scores; for each, the
    ``negatives`` best rows of other labels between ``percent`` of its score are returned. Ties go to the smaller key.

    Rows whose key, label or vector is NULL take no part. Rows that repeat a key count once, by the greatest label and
    vector. Anchors without positives, and positives without a row in their window, return nothing.
    """
    values = rows.select(
        F.col(f"`{key}`").cast("long").alias("key"),
        F.struct(F.col(f"`{label}`").cast("long").alias("label"), F.col(f"`{vector}`").alias("vector")).alias("row"),
        is_anchor.alias("is_anchor"),
    ).where("key IS NOT NULL AND row.label IS NOT NULL AND row.vector IS NOT NULL")
    values = values.groupBy("key").agg(F.max("row").alias("row"), F.max("is_anchor").alias("is_anchor"))
    values = materialize(values.select("key", "row.*", "is_anchor"), "vectors")
    anchors, others = values.where("is_anchor").drop("is_anchor"), values.drop("is_anchor")
    sizes = anchors.count(), others.count()

    any_score = F.array(F.lit(int(_LAST))).alias("limits")
    near = _best_per_slot(anchors.select("*", any_score), others, sizes, positives, same_label=True)
    low, high = percent
    share = F.col("score") * high
    near = near.select(
        "anchor",
        (F.col("rank") - 1).cast("long").alias("slot"),
        F.col("key").alias("positive_id"),
        F.col("score").alias("positive_score"),
        ((share - F.pmod(share, F.lit(100))) / 100).cast("long").alias("limit"),
    )
    near = materialize(near, "positives")

    # Missing positives leave slots without room.
    limits = near.groupBy("anchor").agg(F.sort_array(F.collect_list("limit"), asc=False).alias("limits"))
    padded = F.slice(F.concat("limits", F.array_repeat(F.lit(int(_NONE)), positives)), 1, positives).alias("limits")
    limited = anchors.join(limits, F.col("key") == F.col("anchor")).select("key", "label", "vector", padded)
    slots = _best_per_slot(limited, others, sizes, negatives, same_label=False)
    best = F.collect_list(F.struct((-F.col("score")).alias("order"), "key")).alias("best")
    slots = slots.groupBy("anchor", "slot").agg(best)

    upward = Window.partitionBy("anchor").orderBy(F.desc("slot")).rowsBetween(Window.unboundedPreceding, 0)
    below = F.slice(F.array_sort(F.flatten(F.collect_list("best").over(upward))), 1, negatives)
    merged = near.join(slots, ["anchor", "slot"], "left").withColumn("below", below)
    found = merged.select("anchor", "positive_id", "positive_score", F.posexplode("below").alias("place", "negative"))
    score = -F.col("negative.order")
    return found.where((100 * score >= low * F.col("positive_score")) & (100 * score <= high * F.col("positive_score"))).select(
        F.col("anchor").alias("anchor_id"),
        "positive_id",
        (F.col("place") + 1).alias("rank"),
        F.col("negative.key").alias("negative_id"),
        "positive_score",
        score.alias("negative_score"),
    )
