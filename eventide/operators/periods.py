"""Reports over the events table: time in state, transitions, runs and fleet timelines.

Events are small next to readings (one row per state change), so these are
aggregations over events. Splitting an event at day or hour edges explodes it
into at most one row per edge it crosses inside the reporting window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.columns import MS_PER_DAY, MS_PER_MINUTE, floor_to, ms_to_date, ms_to_timestamp

DOWN_STATES = ("Stopped", "Fault")


def clip_events(events: DataFrame, start: int, end: int) -> DataFrame:
    """Events cut to ``[start, end)``; an open event runs to ``end``.

    Adds ``lo`` and ``hi`` (the clipped interval) and keeps events with ``hi > lo``.
    """
    hi = F.least(F.coalesce(F.col("ts_end"), F.lit(end)), F.lit(end))
    lo = F.greatest(F.col("ts_start"), F.lit(start))
    return events.withColumn("lo", lo).withColumn("hi", hi).where(F.col("hi") > F.col("lo"))


def split_intervals(clipped: DataFrame, step_ms: int, bucket_col: str = "bucket") -> DataFrame:
    """Split ``[lo, hi)`` at multiples of ``step_ms``: one row per piece.

    Adds ``bucket`` (piece's bucket start, epoch ms) and ``piece_ms``.
    """
    buckets = F.sequence(floor_to(F.col("lo"), step_ms), floor_to(F.col("hi") - 1, step_ms), F.lit(step_ms))
    piece = F.least(F.col("hi"), F.col(bucket_col) + step_ms) - F.greatest(F.col("lo"), F.col(bucket_col))
    return clipped.withColumn(bucket_col, F.explode(buckets)).withColumn("piece_ms", piece)


def state_time_per_period(events: DataFrame, start: int, end: int, step_ms: int) -> DataFrame:
    """``(state_config_id, bucket, event_name, duration_ms)`` with positive time."""
    pieces = split_intervals(clip_events(events, start, end), step_ms)
    return (
        pieces.groupBy("state_config_id", "bucket", "event_name")
        .agg(F.sum("piece_ms").alias("duration_ms"))
        .where(F.col("duration_ms") > 0)
    )


def state_time_per_day(events: DataFrame, start: int, end: int) -> DataFrame:
    out = state_time_per_period(events, start, end, MS_PER_DAY)
    return out.select("state_config_id", ms_to_date("bucket").alias("day"), "event_name", "duration_ms")


def state_share_per_group(events: DataFrame, start: int, end: int) -> DataFrame:
    """Share of each group's observed (clipped) time spent in each state."""
    per_name = (
        clip_events(events, start, end)
        .groupBy("state_config_id", "event_name")
        .agg(F.sum(F.col("hi") - F.col("lo")).alias("duration_ms"))
    )
    total = F.sum("duration_ms").over(Window.partitionBy("state_config_id"))
    return per_name.select(
        "state_config_id", "event_name", "duration_ms", (F.col("duration_ms") / total).alias("share")
    )


def transitions(events: DataFrame) -> DataFrame:
    """Consecutive event pairs per group: ``(state_config_id, from_name, to_name)``."""
    nxt = F.lead("event_name").over(Window.partitionBy("state_config_id").orderBy("ts_start"))
    return events.select("state_config_id", F.col("event_name").alias("from_name"), nxt.alias("to_name")).where(
        F.col("to_name").isNotNull()
    )


def state_transition_counts(events: DataFrame) -> DataFrame:
    return transitions(events).groupBy("state_config_id", "from_name", "to_name").agg(
        F.count(F.lit(1)).alias("transitions")
    )


def longest_stops(events: DataFrame, start: int, end: int, k: int = 10) -> DataFrame:
    """The ``k`` longest finished down events inside ``[start, end]``, ranked.

    A global top-k: each task keeps its own k best before one merge, so no
    full sort of the fleet's events happens.
    """
    stops = events.where(
        F.col("event_name").isin(*DOWN_STATES)
        & F.col("ts_end").isNotNull()
        & (F.col("ts_start") >= start)
        & (F.col("ts_end") <= end)
    ).withColumn("duration_ms", F.col("ts_end") - F.col("ts_start"))
    order = [F.col("duration_ms").desc(), F.col("state_config_id").asc(), F.col("ts_start").asc()]
    top = stops.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order))
    return top.select(
        rank.cast("int").alias("rank"), "state_config_id", "event_name", "ts_start", "ts_end", "duration_ms"
    )


def mean_time_between_faults(events: DataFrame, start: int, end: int) -> DataFrame:
    clipped = clip_events(events, start, end)
    return clipped.groupBy("state_config_id").agg(
        F.sum(F.when(F.col("event_name") == "Running", F.col("hi") - F.col("lo")).otherwise(0)).alias("running_ms"),
        F.count(
            F.when((F.col("event_name") == "Fault") & (F.col("ts_start") >= start) & (F.col("ts_start") < end), 1)
        ).alias("faults"),
    ).select(
        "state_config_id",
        "running_ms",
        "faults",
        F.when(F.col("faults") > 0, F.col("running_ms") / F.col("faults")).alias("mtbf_ms"),
    )


def machines_in_state_per_minute(events: DataFrame, start: int, minutes: int) -> DataFrame:
    """Machines in each state at each minute start of the grid.

    Each event adds +1 at its first grid minute and -1 after its last, per
    state; a running sum over the (state, minute) changes gives the counts,
    which are then held until the next change. Work is linear in events plus
    output, independent of how long events last.
    """
    grid_end = start + MS_PER_MINUTE * minutes  # first instant past the grid
    end = F.coalesce(F.col("ts_end"), F.lit(grid_end))
    first_m = F.greatest(F.lit(start), F.col("ts_start") + F.pmod(-F.col("ts_start"), F.lit(MS_PER_MINUTE)))
    after_m = F.least(F.lit(grid_end), end + F.pmod(-end, F.lit(MS_PER_MINUTE)))
    spans = events.select("event_name", first_m.alias("m0"), after_m.alias("m1")).where(F.col("m1") > F.col("m0"))
    deltas = (
        spans.select("event_name", F.col("m0").alias("m"), F.lit(1).alias("d"))
        .unionByName(spans.select("event_name", F.col("m1").alias("m"), F.lit(-1).alias("d")))
        .groupBy("event_name", "m")
        .agg(F.sum("d").alias("d"))
    )
    w = Window.partitionBy("event_name").orderBy("m")
    level = deltas.select(
        "event_name",
        "m",
        F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("machines"),
        F.coalesce(F.lead("m").over(w), F.lit(grid_end)).alias("next_m"),
    ).where((F.col("machines") > 0) & (F.col("m") < grid_end))
    return level.select(
        F.explode(F.sequence("m", F.col("next_m") - MS_PER_MINUTE, F.lit(MS_PER_MINUTE))).alias("m"),
        "event_name",
        "machines",
    ).select(ms_to_timestamp("m").alias("minute"), "event_name", F.col("machines").cast("bigint"))


def short_event_chatter(events: DataFrame, start: int, end: int, short_ms: int = 10_000) -> DataFrame:
    finished = events.where(F.col("ts_end").isNotNull() & (F.col("ts_start") >= start) & (F.col("ts_start") < end))
    return (
        finished.groupBy("state_config_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(F.col("ts_end") - F.col("ts_start") < short_ms, 1)).alias("short_events"),
        )
        .withColumn("short_share", F.col("short_events") / F.col("events"))
    )


def label_runs(events: DataFrame) -> DataFrame:
    """Merge back-to-back events with equal names into runs (gaps and islands)."""
    w = Window.partitionBy("state_config_id").orderBy("ts_start")
    prev = F.lag("event_name").over(w)
    starts = events.withColumn(
        "_new", F.when(prev.isNull() | (prev != F.col("event_name")), 1).otherwise(0)
    ).withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return starts.groupBy("state_config_id", "_run").agg(
        F.first("event_name").alias("event_name"),
        F.min("ts_start").alias("run_start"),
        F.max_by("ts_end", "ts_start").alias("run_end"),
        F.count(F.lit(1)).alias("events"),
    ).drop("_run")


def downtime_per_day(events: DataFrame, start: int, end: int) -> DataFrame:
    """Daily down time per machine, with zero rows for days without any."""
    clipped = clip_events(events, start, end)
    days = F.sequence(F.lit(start), F.lit(end - MS_PER_DAY), F.lit(MS_PER_DAY))
    zeros = (
        clipped.select("state_config_id")
        .distinct()
        .select("state_config_id", F.explode(days).alias("bucket"), F.lit(0).cast("bigint").alias("piece_ms"))
    )
    down = split_intervals(clipped.where(F.col("event_name").isin(*DOWN_STATES)), MS_PER_DAY).select(
        "state_config_id", "bucket", "piece_ms"
    )
    return (
        zeros.unionByName(down)
        .groupBy("state_config_id", "bucket")
        .agg(F.sum("piece_ms").alias("downtime_ms"))
        .select("state_config_id", ms_to_date("bucket").alias("day"), "downtime_ms")
    )


DURATION_BUCKETS = [(1_000, "<1s"), (60_000, "1s-1m"), (600_000, "1m-10m"), (3_600_000, "10m-1h")]


def event_duration_histogram(events: DataFrame, start: int, end: int) -> DataFrame:
    finished = events.where(F.col("ts_end").isNotNull() & (F.col("ts_start") >= start) & (F.col("ts_start") < end))
    d = F.col("ts_end") - F.col("ts_start")
    bucket = F.lit(">=1h")
    for limit, name in reversed(DURATION_BUCKETS):
        bucket = F.when(d < limit, F.lit(name)).otherwise(bucket)
    return finished.groupBy("event_name", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("events"))


def state_at_instant(events: DataFrame, instant: int) -> DataFrame:
    live = events.where(
        (F.col("ts_start") <= instant) & (F.col("ts_end").isNull() | (F.col("ts_end") > instant))
    )
    return live.select("state_config_id", "event_name", "ts_start", (F.lit(instant) - F.col("ts_start")).alias("age_ms"))


def open_events(events: DataFrame, now: int) -> DataFrame:
    return events.where(F.col("ts_end").isNull()).select(
        "state_config_id", "event_name", "ts_start", (F.lit(now) - F.col("ts_start")).alias("open_ms")
    )


def approx_duration_percentiles(events: DataFrame, start: int, end: int, accuracy: int = 10_000) -> DataFrame:
    finished = events.where(F.col("ts_end").isNotNull() & (F.col("ts_start") >= start) & (F.col("ts_start") < end))
    d = F.col("ts_end") - F.col("ts_start")
    return finished.groupBy("event_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx(d, 0.5, accuracy).cast("bigint").alias("p50_ms"),
        F.percentile_approx(d, 0.95, accuracy).cast("bigint").alias("p95_ms"),
    )
