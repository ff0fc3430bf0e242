"""Deal records into weighted shards by rendezvous hashing, with a number for each within its shard.

Every record draws a score for each shard from a hash of its key and the shard's
number and goes to the highest. A shard that is added takes only the records whose
highest score it draws, so no record moves between old shards. All of it is built-in
column functions; the scores need no shuffle, the numbering needs one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rendezvous_shard(key: str | Column, weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) that ``key`` belongs to.

    Shards get records in proportion to their weights. Equal keys share a shard, and
    NULL counts as one key. Ties, which 53-bit draws make all but impossible, go to
    the higher shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    key = F.col(key) if isinstance(key, str) else key
    draws = []
    for shard, weight in enumerate(weights):
        # A NULL key is skipped by the hash, which leaves the shard's number alone to decide.
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        draws.append(F.struct((F.lit(float(weight)) / -F.log(uniform)).alias("score"), F.lit(shard).alias("shard")))
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def number_within_shards(rows: DataFrame, key: str, rows_per_task: int = 1_000_000) -> DataFrame:
    """Add ``slot``: 0, 1, 2, ... without gaps within each ``shard``.

    A shard is numbered in ranges of the key's hash, each in a task of its own, on top
    of the row counts of the ranges before it. There are as many ranges as
    ``rows_per_task`` asks for, so no task holds a whole shard of a large table. The order
    is that of the hash; rows with equal keys (repeated rows, NULL keys) get neighbouring
    slots in any order.
    """
    pieces = max(1, -(-rows.count() // rows_per_task))
    dealt = rows.withColumn("_piece", F.pmod(F.xxhash64(F.lit("slot"), F.col(key)), F.lit(pieces)))
    before = Window.partitionBy("shard").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy("shard", "_piece")
        .agg(F.count("*").alias("_rows"))
        .select("shard", "_piece", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy("shard", "_piece").orderBy(key)
    return (
        dealt.withColumn("_rank", F.row_number().over(within))
        .join(starts, ["shard", "_piece"])
        .withColumn("slot", F.col("_start") + F.col("_rank") - 1)
        .drop("_piece", "_start", "_rank")
    )


def write_shards(rows: DataFrame, path: str) -> None:
    """Write rows that have a ``shard`` column as one Parquet folder for each shard."""
    rows.write.partitionBy("shard").parquet(path)
