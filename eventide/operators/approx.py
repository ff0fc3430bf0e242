"""Fleet-scale estimates: sketches, heavy hitters and sampling.

Each one is a single aggregation whose per-task state is a fixed-size sketch
(HyperLogLog++, quantile summaries) or a count per key, merged after the
shuffle, so the cost does not depend on how skewed the tags are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.columns import MS_PER_HOUR, digit_time, ms_to_timestamp
from eventide.operators.readings import distinct_records


def approx_distinct_tags_per_hour(measurements: DataFrame, start: int, end: int, rsd: float = 0.01) -> DataFrame:
    rows = measurements.where(F.col("q")).select("id", digit_time("t").alias("t_ms")).where(
        (F.col("t_ms") >= start) & (F.col("t_ms") < end)
    )
    hour = F.col("t_ms") - F.pmod(F.col("t_ms"), F.lit(MS_PER_HOUR))
    return rows.groupBy(ms_to_timestamp(hour).alias("hour")).agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("tags")
    )


def heavy_hitters(measurements: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Tags sending at least ``min_share`` of all rows, with their share.

    Counts per tag are exact and pre-reduced in every task. The total is a
    separate count (answered from Parquet footers for a plain scan) and enters
    the plan as a literal, so no global window or cross join is needed.
    """
    total = measurements.count()
    per_tag = measurements.groupBy("id").agg(F.count(F.lit(1)).alias("_n"))
    return per_tag.where(F.col("_n") >= F.lit(min_share * total)).select(
        "id", (F.col("_n") / F.lit(float(max(total, 1)))).alias("share")
    )


def hash_sample(df: DataFrame, fraction: float, key: str = "seq", salt: int = 20260301) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a hash of its key.

    Unlike ``rand()``, the decision does not depend on partitioning or task
    order, so a retried task or a rerun keeps exactly the same rows.
    """
    scale = 1 << 30
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit(salt)), F.lit(scale))
    return df.where(bucket < F.lit(int(fraction * scale)))


def reading_sample(measurements: DataFrame, fraction: float = 0.01) -> DataFrame:
    return hash_sample(distinct_records(measurements), fraction).select("seq", "shard", "id", "v", "q", "t", "arrival")
