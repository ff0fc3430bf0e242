"""Data-quality reports over landed readings and raw payloads.

All of them are aggregations with map-side combine (or filters), so a hot tag
is pre-reduced in every task before its rows meet in a shuffle. Per-shard
orderings use a bucketed prefix scan instead of one window per shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.columns import MS_PER_HOUR, digit_time, finite_number, ms_to_date, ms_to_timestamp, timestamp_to_ms
from eventide.operators.config import configured_tags, join_config
from eventide.operators.readings import distinct_records
from eventide.operators.timeline import neighbor_time
from eventide.sources.payloads import decode_payloads, payload_shape


def timed_records(measurements: DataFrame) -> DataFrame:
    """Distinct records whose time is a digit string, with ``t_ms`` parsed."""
    return distinct_records(measurements).withColumn("t_ms", digit_time("t")).where(F.col("t_ms").isNotNull())


def prefix_max_late(
    records: DataFrame, allowed_ms: int = 2_000, bucket_size: int = 100_000, start_high: DataFrame | None = None
) -> DataFrame:
    """Readings more than ``allowed_ms`` older than the newest earlier one of their shard.

    ``high`` is the largest ``t`` among the shard's rows with smaller ``seq``.
    The running maximum is split into ranges of ``bucket_size`` seqs: each
    range's maximum is combined over earlier ranges (a small window over range
    summaries), then a window within each range finishes the scan. No task
    ever holds a whole shard. ``start_high`` (``shard, high``) carries the
    newest time of rows seen before ``records``, for incremental use.
    """
    with_bucket = records.withColumn("_b", F.floor(F.col("seq") / bucket_size).cast("bigint"))
    summaries = with_bucket.groupBy("shard", "_b").agg(F.max("t_ms").alias("_bmax"))
    carry = summaries.select(
        "shard",
        "_b",
        F.max("_bmax").over(Window.partitionBy("shard").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    if start_high is not None:
        carry = carry.join(start_high.select("shard", F.col("high").alias("_start")), "shard", "left").select(
            "shard", "_b", F.greatest("_carry", "_start").alias("_carry")
        )
    local = Window.partitionBy("shard", "_b").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    scanned = with_bucket.join(carry, ["shard", "_b"], "left").withColumn(
        "_high", F.greatest(F.max("t_ms").over(local), F.col("_carry"))
    )
    return scanned.where(F.col("t_ms") < F.col("_high") - allowed_ms).select(
        "seq", "shard", "id", F.col("t_ms").alias("t"), (F.col("_high") - F.col("t_ms")).alias("lateness_ms")
    )


def late_counts_per_shard(late: DataFrame) -> DataFrame:
    return late.groupBy("shard").agg(F.count(F.lit(1)).alias("late_readings"), F.max("lateness_ms").alias("max_lateness_ms"))


def _exact_percentile(values: DataFrame, key: str, value: str, fractions: dict[str, float]) -> DataFrame:
    """Nearest-rank percentiles per key: the smallest value with at least the fraction at or below it.

    Values are first counted per distinct value (an aggregation), then a
    running count over the distinct values of a key picks each rank. Memory
    grows with the number of distinct values, not with the rows of a hot key.
    """
    hist = values.groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(key).orderBy(value)
    cum = hist.withColumn("_cum", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))).withColumn(
        "_n", F.sum("_c").over(Window.partitionBy(key))
    )
    aggs = [
        F.min(F.when(F.col("_cum") >= F.ceil(F.col("_n") * F.lit(frac)), F.col(value))).alias(name)
        for name, frac in fractions.items()
    ]
    return cum.groupBy(key).agg(*aggs)


def lateness_by_tag(measurements: DataFrame) -> DataFrame:
    rec = timed_records(measurements).withColumn("delay", timestamp_to_ms("arrival") - F.col("t_ms"))
    stats = rec.groupBy("id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.max("delay").alias("max_ms"),
        F.count(F.when(F.col("delay") > 2000, 1)).alias("late_2s"),
        F.count(F.when(F.col("delay") < 0, 1)).alias("early"),
    )
    pct = _exact_percentile(rec.select("id", "delay"), "id", "delay", {"p50_ms": 0.5, "p99_ms": 0.99})
    pct = pct.withColumnRenamed("id", "_pid")
    joined = stats.join(pct, stats["id"].eqNullSafe(pct["_pid"]))
    return joined.select("id", "readings", "p50_ms", "p99_ms", "max_ms", "late_2s", "early")


def clock_ahead_readings(measurements: DataFrame, tolerance_ms: int = 1_000) -> DataFrame:
    # Copies of a record are equal, so only the few that run ahead need to be told apart.
    ahead = measurements.where(digit_time("t") - timestamp_to_ms("arrival") > tolerance_ms)
    return timed_records(ahead).withColumn("ahead_ms", F.col("t_ms") - timestamp_to_ms("arrival")).select(
        "seq", "id", F.col("t_ms").alias("t"), "arrival", "ahead_ms"
    )


def tag_quality_report(measurements: DataFrame) -> DataFrame:
    """Per tag: rows, replays, bad quality, bad time, non-numeric values, resends.

    Three aggregation levels: records (by all columns, counting copies), then
    readings ``(id, t, v)``, then tags.
    """
    records = measurements.groupBy("seq", "id", "v", "q", "t").agg(F.count(F.lit(1)).alias("_copies"))
    readings = records.groupBy("id", "t", "v").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("_records"),
        F.count(F.when(~F.coalesce(F.col("q"), F.lit(False)), 1)).alias("bad_quality"),
        F.count(F.when(digit_time("t").isNull(), 1)).alias("bad_time"),
        F.count(F.when(finite_number("v").isNull(), 1)).alias("non_numeric"),
    )
    return readings.groupBy("id").agg(
        F.sum("rows").alias("rows"),
        F.sum(F.col("rows") - F.col("_records")).alias("replayed"),
        F.sum("bad_quality").alias("bad_quality"),
        F.sum("bad_time").alias("bad_time"),
        F.sum("non_numeric").alias("non_numeric"),
        F.sum(F.col("_records") - 1).alias("repeats"),
    )


def duplicate_readings(measurements: DataFrame) -> DataFrame:
    return (
        measurements.groupBy("id", "t", "v")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("seq").alias("distinct_seqs"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        .where(F.col("copies") > 1)
    )


def plain_tag(tag: Column | str) -> Column:
    """A tag id in lower case without white space around it."""
    return F.lower(F.regexp_replace(tag, r"(?U)^\s+|\s+$", ""))


def unconfigured_tags(measurements: DataFrame, state_config: DataFrame, value_config: DataFrame) -> DataFrame:
    """Tags that match no configured tag, with a near match after trim and lower-case."""
    tags = configured_tags(state_config, value_config)
    counts = measurements.groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
    unknown = counts.join(tags.withColumnRenamed("tag_uuid", "id"), "id", "left_anti")

    normal = tags.groupBy(plain_tag("tag_uuid").alias("_norm")).agg(F.min("tag_uuid").alias("near_match"))
    return unknown.withColumn("_norm", plain_tag("id")).join(normal, "_norm", "left").select("id", "rows", "near_match")


def recover_readings(measurements: DataFrame, state_config: DataFrame, value_config: DataFrame) -> DataFrame:
    """Readings whose damaged time or tag id can mean only one thing, repaired.

    A time of ten digits is in seconds, and an ISO-8601 time in UTC is that instant. A tag id that no
    configuration has becomes the only configured tag that it equals but for case and outer white space.
    """
    tags = configured_tags(state_config, value_config)
    same = tags.groupBy(plain_tag("tag_uuid").alias("_plain")).agg(F.collect_set("tag_uuid").alias("_tags"))
    seconds, iso = F.col("t").rlike(r"\A[0-9]{10}\z"), F.col("t").rlike(r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z\z")
    repaired = F.when(seconds, F.col("t").try_cast("bigint") * 1000).when(iso, F.unix_millis(F.col("t").try_cast("timestamp")))
    time_repaired, tag_repaired = seconds | iso, ~F.array_contains("_tags", F.col("id"))
    found = join_config(measurements.withColumn("_plain", plain_tag("id")), same, "_plain")
    return (
        found.where(~tag_repaired | (F.size("_tags") == 1))
        .where(time_repaired | tag_repaired)
        .select(
            "seq",
            "shard",
            F.when(tag_repaired, F.col("_tags")[0]).otherwise(F.col("id")).alias("id"),
            "v",
            "q",
            F.when(time_repaired, repaired).otherwise(digit_time("t")).alias("t"),
            "arrival",
            time_repaired.alias("time_repaired"),
            tag_repaired.alias("tag_repaired"),
        )
        .where(F.col("t") >= 0)
        .dropDuplicates(["seq"])  # copies of a record are equal, and few are left here
    )


def usable_time_records(measurements: DataFrame) -> DataFrame:
    """Good-quality rows with a digit time (not de-duplicated): ``(seq, id, t_ms)``."""
    return measurements.where(F.col("q")).select("seq", "id", digit_time("t").alias("t_ms")).where(
        F.col("t_ms").isNotNull()
    )


def stale_tags(measurements: DataFrame, state_config: DataFrame, value_config: DataFrame, now: int, stale_ms: int = MS_PER_HOUR) -> DataFrame:
    tags = configured_tags(state_config, value_config)
    last = usable_time_records(measurements).groupBy(F.col("id").alias("tag_uuid")).agg(F.max("t_ms").alias("last_t"))
    silent = F.lit(now) - F.col("last_t")
    return tags.join(last, "tag_uuid", "left").select(
        "tag_uuid", "last_t", silent.alias("silent_ms"), (F.col("last_t").isNull() | (silent > stale_ms)).alias("stale")
    )


def data_gaps(
    measurements: DataFrame,
    state_config: DataFrame,
    value_config: DataFrame,
    start: int,
    end: int,
    gap_ms: int = 600_000,
    widths: DataFrame | None = None,
) -> DataFrame:
    """Gaps longer than ``gap_ms`` between consecutive distinct reading times of configured tags.

    ``widths`` (``id, bucket_ms``) splits hot tags into time buckets.
    """
    tags = configured_tags(state_config, value_config)
    times = (
        usable_time_records(measurements)
        .where((F.col("t_ms") >= start) & (F.col("t_ms") < end))
        .join(tags.withColumnRenamed("tag_uuid", "id"), "id", "left_semi")
        .select("id", F.col("t_ms").alias("t"))
        .distinct()
    )
    nxt = neighbor_time(times, "id", "gap_end", "next", widths, order=["t"])
    return (
        nxt.select(F.col("id").alias("tag_uuid"), F.col("t").alias("gap_start"), "gap_end")
        .withColumn("gap_ms", F.col("gap_end") - F.col("gap_start"))
        .where(F.col("gap_ms") > gap_ms)
    )


def reading_rate_per_hour(measurements: DataFrame, start: int, end: int) -> DataFrame:
    rec = timed_records(measurements).where((F.col("t_ms") >= start) & (F.col("t_ms") < end))
    hour = F.col("t_ms") - F.pmod(F.col("t_ms"), F.lit(MS_PER_HOUR))
    return rec.groupBy("id", ms_to_timestamp(hour).alias("hour")).agg(
        F.count(F.when(F.col("q"), 1)).alias("good"),
        F.count(F.when(~F.col("q"), 1)).alias("bad"),
        F.count(F.when(F.col("q").isNull(), 1)).alias("unknown"),
    )


def payload_shape_report(payloads: DataFrame) -> DataFrame:
    decoded = decode_payloads(distinct_records(payloads))
    day = ms_to_date(timestamp_to_ms("arrival"))
    return decoded.groupBy(day.alias("day"), payload_shape(decoded).alias("shape")).agg(
        F.count(F.lit(1)).alias("records")
    )


def config_coverage(measurements: DataFrame, state_config: DataFrame, value_config: DataFrame) -> DataFrame:
    group_tags = (
        state_config.select(F.col("id").alias("state_config_id"), "tag_uuid", F.lit(True).alias("_own"))
        .unionByName(value_config.select("state_config_id", "tag_uuid", F.lit(False).alias("_own")))
        .join(state_config.select(F.col("id").alias("state_config_id")), "state_config_id", "left_semi")
        .groupBy("state_config_id", "tag_uuid")
        .agg(F.max("_own").alias("_own"))
    )
    reporting = usable_time_records(measurements).select(F.col("id").alias("tag_uuid")).distinct().withColumn("_rep", F.lit(True))
    joined = join_config(reporting, group_tags, "tag_uuid", "right")
    return joined.groupBy("state_config_id").agg(
        F.count(F.lit(1)).alias("tags"),
        F.count(F.when(F.col("_rep"), 1)).alias("reporting"),
        F.max(F.when(F.col("_own"), F.coalesce(F.col("_rep"), F.lit(False)))).alias("state_reporting"),
    ).select("state_config_id", "tags", "reporting", (F.col("tags") - F.col("reporting")).alias("silent"), "state_reporting")


def reading_rejects(payloads: DataFrame, measurements: DataFrame, state_config: DataFrame, value_config: DataFrame) -> DataFrame:
    """Every unusable raw record or landed reading with the first reason that applies."""
    bad_payloads = decode_payloads(distinct_records(payloads)).where(~F.col("decodable")).select(
        F.lit("payloads").alias("source"), "seq", F.lit("undecodable").alias("reason"), F.col("data").alias("raw")
    )
    value_tags = value_config.select(F.col("tag_uuid").alias("_vt")).distinct().withColumn("_is_value", F.lit(True))
    state_tags = state_config.select(F.col("tag_uuid").alias("_st")).distinct().withColumn("_is_state", F.lit(True))
    rec = distinct_records(measurements).select("seq", "id", "v", "q", "t")
    rec = join_config(rec, value_tags, rec["id"] == value_tags["_vt"], "left")
    rec = join_config(rec, state_tags, rec["id"] == state_tags["_st"], "left")
    good = F.coalesce(F.col("q"), F.lit(False))
    reason = (
        F.when(digit_time("t").isNull(), F.lit("bad_time"))
        .when(good & F.col("_is_value").isNotNull() & finite_number("v").isNull(), F.lit("bad_value"))
        .when(good & F.col("_is_state").isNotNull() & F.col("v").isNull(), F.lit("null_label"))
    )
    bad_rows = rec.select(F.lit("measurements").alias("source"), "seq", reason.alias("reason"), F.col("v").alias("raw")).where(
        F.col("reason").isNotNull()
    )
    return bad_payloads.unionByName(bad_rows)


def reject_counts(rejects: DataFrame) -> DataFrame:
    return rejects.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("rejects"))

