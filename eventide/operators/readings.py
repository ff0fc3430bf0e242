"""Cleaning of landed readings: quality filter, time parsing and de-duplication.

A landed reading is ``(seq, shard, id, v, q, t, arrival)`` with ``t`` as text.
``(shard, seq)`` identifies a record and copies of a record share it; a device
that resends a reading produces the same ``(id, t, v)`` under a new ``seq``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.columns import digit_time, finite_number


def distinct_records(readings: DataFrame) -> DataFrame:
    """One row per ``seq``: copies delivered twice by the source count once."""
    return readings.dropDuplicates(["seq"])


def good_quality(readings: DataFrame) -> DataFrame:
    """Rows whose quality flag is true; false and missing flags go."""
    return readings.where(F.col("q"))


def dedupe_readings(readings: DataFrame, time_col: str = "t") -> DataFrame:
    """One row per ``(id, time, v)``, the one with the lowest ``seq``.

    This removes both replayed records (same seq) and readings resent by the
    device (new seq). It is an aggregation with map-side combine, so a hot tag
    is pre-reduced before the shuffle; the key includes the time, so no single
    key grows with a tag's volume.
    """
    others = [c for c in readings.columns if c not in ("id", time_col, "v", "seq")]
    first = F.min_by(F.struct(*[F.col(c) for c in others]), F.col("seq")) if others else None
    aggs = [F.min("seq").alias("seq")] + ([first.alias("_first")] if first is not None else [])
    out = readings.groupBy("id", time_col, "v").agg(*aggs)
    if others:
        out = out.select("seq", "id", "v", time_col, *[F.col(f"_first.{c}").alias(c) for c in others])
    return out


def usable_readings(measurements: DataFrame) -> DataFrame:
    """Good-quality readings with a digit time, de-duplicated, with ``t`` as epoch ms.

    Columns: ``seq, id, v, t`` (``t`` a long). Readings equal in id, time text
    and value count once under their lowest ``seq``.
    """
    cleaned = (
        good_quality(measurements)
        .select("seq", "id", "v", F.col("t").alias("t_text"))
        .where(digit_time("t_text").isNotNull())
    )
    return dedupe_readings(cleaned, time_col="t_text").select(
        "seq", "id", "v", digit_time("t_text").alias("t")
    )


def good_records(measurements: DataFrame) -> DataFrame:
    """Good-quality rows with a digit time, not yet de-duplicated: ``seq, id, v, t_text, t``."""
    return (
        good_quality(measurements)
        .select("seq", "id", "v", F.col("t").alias("t_text"))
        .where(digit_time("t_text").isNotNull())
        .withColumn("t", digit_time("t_text"))
    )


def dealt(df: DataFrame, tasks: int | None, *columns: str) -> DataFrame:
    """``df`` hash-partitioned by ``columns``, into ``tasks`` partitions if given (see ``timeline.task_count``)."""
    return df.repartition(tasks, *columns) if tasks else df.repartition(*columns)


def spread(df: DataFrame, tasks: int | None, *columns: str) -> DataFrame:
    """:func:`dealt` into ``tasks`` partitions if given; otherwise ``df`` stays as it is, for Spark to shuffle when needed."""
    return dealt(df, tasks, *columns) if tasks else df


def time_bucket() -> Column:
    """Number of a row's time bucket of ``bucket_ms``; 0 for keys that are not split.

    It is never null: a join on a column that may be null filters one of its sides first, and two
    sides made from the same rows would then be shuffled separately.
    """
    return F.coalesce(F.floor(F.col("t") / F.col("bucket_ms")), F.lit(0)).cast("bigint")


def dedupe_clustered(
    records: DataFrame, cluster_by: list[str], carry: list[str] | None = None, tasks: int | None = None
) -> DataFrame:
    """De-duplicate readings by ``(id, t_text, v)`` (lowest ``seq``) inside a
    partitioning by ``cluster_by`` that later windows reuse.

    The records are hash-partitioned once by ``cluster_by``; the aggregation's
    keys include those columns, so Spark plans it on that partitioning without
    a second exchange, and windows partitioned by ``cluster_by`` follow without
    one either. ``carry`` columns are functions of the keys and ride along.
    """
    keys = list(dict.fromkeys(cluster_by + (carry or []) + ["id", "t_text", "t", "v"]))
    return dealt(records, tasks, *cluster_by).groupBy(*keys).agg(F.min("seq").alias("seq"))


def dedupe_split(records: DataFrame, key: str, widths: DataFrame | None, tasks: int | None = None) -> DataFrame:
    """:func:`dedupe_clustered` by ``key``, or by ``(key, time bucket)`` for keys in
    ``widths`` (``key, bucket_ms``), so a hot key's de-duplication is spread
    over many tasks. Copies of a reading share its time, hence its bucket.
    """
    if widths is None:
        return dedupe_clustered(records, [key], tasks=tasks)
    with_b = records.join(F.broadcast(widths), key, "left").withColumn("_b", time_bucket()).drop("bucket_ms")
    return dedupe_clustered(with_b, [key, "_b"], tasks=tasks).drop("_b")


def numeric_readings(readings: DataFrame) -> DataFrame:
    """Readings whose value is a finite number, with ``x`` the value as a double."""
    return readings.withColumn("x", finite_number("v")).where(F.col("x").isNotNull())


def readings_of_tags(readings: DataFrame, tags: DataFrame, tag_col: str = "tag_uuid") -> DataFrame:
    """Readings whose id equals one of ``tags`` exactly (a left-semi join).

    ``tags`` is config-sized (possibly derived from config), so it is counted
    and broadcast when small; Spark's own estimate of a derived tag list can be
    far too large and would otherwise shuffle every reading.
    """
    from eventide.operators.config import join_config

    distinct_tags = tags.select(F.col(tag_col).alias("_tag")).distinct()
    return join_config(readings, distinct_tags, readings["id"] == distinct_tags["_tag"], "left_semi")
