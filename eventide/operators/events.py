"""State events: each state reading of a group starts an event that ends at the next.

The event table of a group is a window over its state readings alone, which are
a small share of all readings: one shuffle by group and a sort by time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.columns import finite_number
from eventide.operators.config import join_config
from eventide.operators.readings import dedupe_split
from eventide.operators.timeline import neighbor_time


def state_readings(readings: DataFrame, groups: DataFrame) -> DataFrame:
    """Readings of each group's state tag with a label: ``(group_id, seq, t, v)``.

    ``readings`` are usable readings (``seq, id, v, t``); ``groups`` have
    ``group_id, tag_uuid``. The id must equal the tag exactly. A tag that is the
    state tag of several groups yields one row per group.
    """
    labelled = readings.where(F.col("v").isNotNull()).select("seq", "id", "v", "t")
    cfg = groups.select("group_id", F.col("tag_uuid").alias("id"))
    return join_config(labelled, cfg, "id").select("group_id", "seq", "t", "v")


def state_points(
    records: DataFrame, groups: DataFrame, widths: DataFrame | None = None, tasks: int | None = None
) -> DataFrame:
    """State readings from good records (not de-duplicated) in one shuffle.

    Records are routed to groups by a broadcast join, shuffled once by group,
    de-duplicated on that partitioning; the event windows then reuse it.
    Columns: ``group_id, seq, t, v``.
    """
    labelled = records.where(F.col("v").isNotNull())
    routed = join_config(labelled, groups.select("group_id", F.col("tag_uuid").alias("id")), "id")
    return dedupe_split(routed, "group_id", widths, tasks).select("group_id", "seq", "t", "v")


def _by_group(group_col: str = "group_id"):
    return Window.partitionBy(group_col).orderBy("t", "seq")


def events_from_starts(starts: DataFrame, widths: DataFrame | None = None, tasks: int | None = None) -> DataFrame:
    """Events from ordered event starts ``(group_id, seq, t, name)``.

    Each start ends at the next start with a larger ``t``; of starts sharing a
    ``t`` only the last (by ``seq``) remains; the last event is open.
    ``widths`` (``group_id, bucket_ms``) splits hot groups into time buckets.
    """
    return (
        neighbor_time(starts, "group_id", "_next_t", "next", widths, tasks=tasks)
        .where(F.col("_next_t").isNull() | (F.col("_next_t") != F.col("t")))
        .select(
            F.col("group_id").alias("state_config_id"),
            F.col("name").alias("event_name"),
            F.col("t").alias("ts_start"),
            F.col("_next_t").alias("ts_end"),
        )
    )


def detect_events(readings: DataFrame, groups: DataFrame) -> DataFrame:
    """The events table of discrete-state groups: ``state_config_id, event_name, ts_start, ts_end``.

    Labels are never compared: a repeated label starts a new event.
    """
    return events_from_starts(state_readings(readings, groups).withColumnRenamed("v", "name"))


def event_changelog(readings: DataFrame, groups: DataFrame) -> DataFrame:
    """The changelog a live job emits: an ``open`` row per state reading and a
    ``close`` row for the reading before it, with ``reading_seq`` the causing reading.

    Applied in order as upserts on ``(state_config_id, ts_start)`` it yields
    :func:`detect_events`.
    """
    return changelog_from_states(state_readings(readings, groups))


def changelog_from_states(states: DataFrame) -> DataFrame:
    """:func:`event_changelog` from state readings ``(group_id, seq, t, v)``."""
    prev = states.withColumn("_prev", F.lag(F.struct("v", "t")).over(_by_group()))
    opens = prev.select(
        F.col("group_id").alias("state_config_id"),
        F.col("v").alias("event_name"),
        F.col("t").alias("ts_start"),
        F.lit(None).cast("bigint").alias("ts_end"),
        F.lit("open").alias("change"),
        F.col("seq").alias("reading_seq"),
    )
    closes = prev.where(F.col("_prev").isNotNull()).select(
        F.col("group_id").alias("state_config_id"),
        F.col("_prev.v").alias("event_name"),
        F.col("_prev.t").alias("ts_start"),
        F.col("t").alias("ts_end"),
        F.lit("close").alias("change"),
        F.col("seq").alias("reading_seq"),
    )
    return opens.unionByName(closes)


def band_of(x, bounds):
    """Index of the band holding ``x``: the number of bounds at or below it."""
    return F.size(F.filter(bounds, lambda b: b <= x))


def band_starts(states: DataFrame, threshold_groups: DataFrame) -> DataFrame:
    """State readings ``(group_id, seq, t, v)`` that start a band event: ``(group_id, seq, t, name, band)``.

    The first reading of a group and each reading whose band differs from the
    previous reading's start an event named after the band.
    """
    cfg = threshold_groups.select("group_id", "bounds", "labels")
    numeric = states.select("group_id", "seq", "t", finite_number("v").alias("x")).where(F.col("x").isNotNull())
    banded = join_config(numeric, cfg, "group_id").select(
        "group_id", "seq", "t", band_of(F.col("x"), F.col("bounds")).alias("band"), "labels"
    )
    prev_band = F.lag("band").over(_by_group())
    return (
        banded.withColumn("_prev_band", prev_band)
        .where(F.col("_prev_band").isNull() | (F.col("_prev_band") != F.col("band")))
        .select("group_id", "seq", "t", F.element_at("labels", F.col("band") + 1).alias("name"), "band")
    )


def threshold_starts(readings: DataFrame, threshold_groups: DataFrame) -> DataFrame:
    """:func:`band_starts` of usable readings ``(seq, id, v, t)``."""
    return band_starts(state_readings(readings, threshold_groups), threshold_groups)


def threshold_events(readings: DataFrame, threshold_groups: DataFrame) -> DataFrame:
    """Events of numeric state tags cut into configured bands."""
    return events_from_starts(threshold_starts(readings, threshold_groups))


def merge_events(stored: DataFrame, new_events: DataFrame) -> DataFrame:
    """Upsert ``new_events`` into the stored events table on ``(state_config_id, ts_start)``.

    New rows win; of several stored rows with one key the largest ``id`` wins.
    One aggregation (map-side combined) instead of an anti-join plus union, and
    idempotent: merging the same events again changes nothing.
    """
    old = stored.select(
        "state_config_id", "ts_start", "event_name", "ts_end", F.lit(0).alias("_prio"), F.col("id").alias("_id")
    )
    new = new_events.select(
        "state_config_id",
        "ts_start",
        "event_name",
        "ts_end",
        F.lit(1).alias("_prio"),
        F.lit(None).cast("bigint").alias("_id"),
    )
    winner = F.max_by(F.struct("event_name", "ts_end"), F.struct("_prio", "_id"))
    return (
        old.unionByName(new)
        .groupBy("state_config_id", "ts_start")
        .agg(winner.alias("_w"))
        .select("state_config_id", "_w.event_name", "ts_start", "_w.ts_end")
    )


def event_repairs(complete: DataFrame, live: DataFrame) -> DataFrame:
    """What is missing or wrong in the events table ``live``, by the events in ``complete``.

    One row for each event that ``live`` lacks (``change`` is ``insert``) or holds with another name or end
    (``update``), with the right values and those of ``live``. Upserting the rows into ``live`` on
    ``(state_config_id, ts_start)`` mends it, after which there is nothing left to repair.
    """
    held = live.select(
        "state_config_id",
        "ts_start",
        F.struct(F.col("event_name").alias("name"), F.col("ts_end").alias("end")).alias("live"),
    )
    right = F.struct(F.col("event_name").alias("name"), F.col("ts_end").alias("end"))
    matched = complete.join(held, ["state_config_id", "ts_start"], "left")
    return matched.where(~right.eqNullSafe(F.col("live"))).select(
        "state_config_id",
        "ts_start",
        F.when(F.col("live").isNull(), "insert").otherwise("update").alias("change"),
        "event_name",
        "ts_end",
        F.col("live.name").alias("live_event_name"),
        F.col("live.end").alias("live_ts_end"),
    )
