"""Batch jobs over a folder of stored tables.

Each public function takes ``(spark, tables_dir)`` and returns the job's result
as a DataFrame; nothing is collected. ``tables_dir`` holds one Parquet table per
input (``measurements``, ``payloads``, ``state_config``, ``value_config``,
``event_store``). Report windows and parameters default to the period the
tables cover and can be passed explicitly.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.columns import MS_PER_DAY, MS_PER_HOUR
from eventide.operators import approx, config, events, integrity, models, periods, quality, readings, signals, timeline, values
from eventide.session import materialize
from eventide.sources.tables import Tables

# The reporting period of the stored history: 2026-03-01T00:00Z to 2026-03-11T00:00Z.
PERIOD_START = 1_772_323_200_000
PERIOD_END = 1_773_187_200_000
PERIOD_MINUTES = (PERIOD_END - PERIOD_START) // 60_000
# The first week of the period trains models that are scored on the rest.
TRAINING_END = PERIOD_START + 7 * MS_PER_DAY
# The instant of the fleet snapshot and the day that is recomputed by a backfill.
SNAPSHOT_AT = 1_772_755_200_000
BACKFILL_DAY = (1_772_668_800_000, 1_772_755_200_000)


class History:
    """Inputs and shared intermediate results of the batch jobs over one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str, split_rows: int = timeline.TARGET_ROWS):
        self.spark = spark
        self.tables = Tables(spark, tables_dir)
        # Timelines with more points than this are split into time buckets.
        self.split_rows = split_rows

    @cached_property
    def readings(self) -> DataFrame:
        """Usable readings: good quality, digit time, de-duplicated."""
        return readings.usable_readings(self.tables.measurements)

    def readings_of(self, tags: DataFrame) -> DataFrame:
        """Usable readings of ``tags`` (``tag_uuid``) only: filtered by a broadcast
        semi-join before the de-duplication shuffle, so unrelated tags never move."""
        relevant = readings.readings_of_tags(self.records, tags)
        deduped = readings.dedupe_readings(relevant.select("seq", "id", "v", "t_text", "t"), time_col="t_text")
        return deduped.select("seq", "id", "v", "t")

    @cached_property
    def records(self) -> DataFrame:
        """Good-quality records with digit times, before de-duplication."""
        return readings.good_records(self.tables.measurements)

    @cached_property
    def groups(self) -> DataFrame:
        return config.discrete_groups(self.tables.state_config)

    @cached_property
    def value_configs(self) -> DataFrame:
        return config.valid_value_configs(self.tables.value_config, self.groups)

    @cached_property
    def boundaries(self) -> DataFrame:
        """State readings of discrete groups (one shuffle by group)."""
        return events.state_points(self.records, self.groups, self.group_widths, self.event_tasks)

    @cached_property
    def events(self) -> DataFrame:
        return events.events_from_starts(self.boundaries.withColumnRenamed("v", "name"), self.group_widths, self.event_tasks)

    def _checked(self, widths: DataFrame) -> DataFrame | None:
        """``widths`` when any key needs splitting (a small table by construction), else None.

        The answer only chooses between two plans that return the same rows. Each
        ``History`` asks anew, so a table that has grown since is seen as it is.
        """
        return None if widths.isEmpty() else F.broadcast(widths)

    @cached_property
    def tag_widths(self) -> DataFrame | None:
        """Time-bucket widths of tags with more than ``split_rows`` readings."""
        return self._checked(timeline.key_widths(self.tag_volume, "id", self.split_rows))

    @cached_property
    def config_widths(self) -> DataFrame | None:
        """Time-bucket widths of value configs whose tag sends more than ``split_rows`` readings."""
        volume = self.value_configs.join(self.tag_volume.withColumnRenamed("id", "tag_uuid"), "tag_uuid")
        return self._checked(timeline.key_widths(volume.drop("tag_uuid"), "value_config_id", self.split_rows))

    @cached_property
    def group_volume(self) -> DataFrame:
        """Readings of each group's state tag and the most in any hour."""
        return self.groups.join(self.tag_volume.withColumnRenamed("id", "tag_uuid"), "tag_uuid").drop("tag_uuid")

    @cached_property
    def group_widths(self) -> DataFrame | None:
        """Time-bucket widths of groups whose state tag sends more than ``split_rows`` readings."""
        return self._checked(timeline.key_widths(self.group_volume, "group_id", self.split_rows))

    @cached_property
    def event_tasks(self) -> int | None:
        """Into how many tasks work on all state readings is dealt; None leaves it to Spark."""
        return timeline.task_count(self.group_volume.agg(F.sum("n")).first()[0])

    @cached_property
    def tasks(self) -> int | None:
        """Into how many tasks work on all readings is dealt; None leaves it to Spark."""
        return timeline.task_count(self.tag_volume.agg(F.sum("n")).first()[0])

    @cached_property
    def signal(self) -> DataFrame:
        return signals.value_tag_signal(self.records, self.tables.value_config, self.tag_widths, self.tasks)

    @cached_property
    def tag_volume(self) -> DataFrame:
        """Rows per tag and in its densest hour, from the ``id`` and ``t`` columns only.

        Stored once: every choice of widths and tasks reads it, and none scans the readings again.
        """
        return materialize(timeline.tag_volume(self.records.select("id", "t")), "tag-volume")

    @cached_property
    def targets(self) -> DataFrame:
        return values.timeline_targets(self.groups, self.value_configs)

    @cached_property
    def point_volume(self) -> DataFrame:
        """Points on each value config's timeline and the most in any hour."""
        return timeline.config_volume(self.tag_volume, self.targets)

    @cached_property
    def point_counts(self) -> tuple[int | None, int | None]:
        """Points on all timelines and on the longest one."""
        return tuple(self.point_volume.agg(F.sum("n"), F.max("n")).first())

    @cached_property
    def point_tasks(self) -> int | None:
        """Into how many tasks work on timelines and their results is dealt; None leaves it to Spark."""
        return timeline.task_count(self.point_counts[0])

    def value_rows(self, close: str = values.CLOSE_ALL, detail: bool = False) -> DataFrame:
        """Values rows; timelines of configs above ``split_rows`` points run in time buckets.

        The driver sees only the number of points and the largest config's. When no config needs a split the plan is the
        single-window one (one shuffle by config, no bucket summaries).
        """
        routed = values.routed_points(self.records, self.targets)
        if (self.point_counts[1] or 0) <= self.split_rows:
            points = values.dedupe_points(routed, ["value_config_id"], self.point_tasks).select(*values.POINT_COLUMNS)
            rows = values.running_results(values.value_segments(points, close))
        else:
            widths = timeline.key_widths(self.point_volume, "value_config_id", self.split_rows)
            rows = timeline.bucketed_value_rows(routed, F.broadcast(widths), close == values.CLOSE_ALL, self.point_tasks)
        return rows if detail else rows.select(*values.VALUES_COLUMNS)

    @cached_property
    def final_aggregates(self) -> DataFrame:
        return values.event_final_aggregates(self.value_rows(detail=True), self.events, self.point_tasks)

    @cached_property
    def transition_counts(self) -> DataFrame:
        return periods.state_transition_counts(self.events)


# Core jobs ------------------------------------------------------------------


def detect_events(spark: SparkSession, tables_dir: str, split_rows: int = timeline.TARGET_ROWS) -> DataFrame:
    """The events table of every discrete-state machine, rebuilt from stored readings."""
    return History(spark, tables_dir, split_rows).events


def late_event_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events that a live job missed or got wrong because it dropped readings more than 2 s late, with the right values."""
    h = History(spark, tables_dir)
    late = readings.readings_of_tags(late_readings(spark, tables_dir), h.groups).select("seq").distinct()
    on_time = readings.readings_of_tags(h.records, h.groups).join(late, "seq", "left_anti")
    seen = events.state_points(on_time, h.groups, h.group_widths, h.event_tasks)
    live_events = events.events_from_starts(seen.withColumnRenamed("v", "name"), h.group_widths, h.event_tasks)
    return events.event_repairs(h.events, live_events)


def event_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open and close rows a live job emits, one pair per state reading."""
    h = History(spark, tables_dir)
    return events.changelog_from_states(h.boundaries)


def event_value_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every running and closing time-weighted value row, all slots closing at each event."""
    return History(spark, tables_dir).value_rows()


def event_values_first_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value rows where only slot-0 configs close at event boundaries."""
    return History(spark, tables_dir).value_rows(close=values.CLOSE_FIRST_SLOT)


def events_merge_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored events table after upserting the events detected from history."""
    h = History(spark, tables_dir)
    return events.merge_events(h.tables.event_store, h.events)


def event_table_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tiling problems of the merged events table."""
    return integrity.event_table_integrity(events_merge_history(spark, tables_dir))


def tag_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tag role, state and value roles together, as the readings are joined to them."""
    t = Tables(spark, tables_dir)
    return config.tag_catalog(t.state_config, t.value_config)


def enriched_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good-quality readings joined to every role of their tag."""
    t = Tables(spark, tables_dir)
    good = readings.distinct_records(readings.good_quality(t.measurements)).select("seq", "id", "v", "t")
    roles = config.tag_catalog(t.state_config, t.value_config).withColumnRenamed("tag_uuid", "id")
    return config.join_config(good, roles, "id").select(
        "seq", "id", "v", "t", "group_id", "category", "method", "config", "slot", "value_config_id"
    )


def threshold_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events of machines whose state is a number, cut where the reading changes band."""
    h = History(spark, tables_dir)
    tgroups = config.threshold_groups(h.tables.state_config)
    return events.threshold_events(h.readings_of(tgroups.select("tag_uuid")), tgroups)


def threshold_event_value_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value rows of machines whose events come from numeric bands."""
    h = History(spark, tables_dir)
    tgroups = config.threshold_groups(h.tables.state_config)
    vcs = config.valid_value_configs(h.tables.value_config, tgroups.select("group_id", "tag_uuid"))
    usable = h.readings_of(tgroups.select("tag_uuid").unionByName(vcs.select("tag_uuid")))
    starts = events.threshold_starts(usable, tgroups).select("group_id", "seq", "t")
    return values.event_value_results(usable, starts, vcs)


def reanchor_last_values(spark: SparkSession, tables_dir: str, anchor: int = PERIOD_END) -> DataFrame:
    """Each value config's last held value, moved to ``anchor`` to seed a next run (NULL if a later reading exists)."""
    h = History(spark, tables_dir)
    return values.reanchor(h.readings_of(h.value_configs.select("tag_uuid")), h.value_configs, anchor)


def backfill_values_for_day(spark: SparkSession, tables_dir: str, day: tuple[int, int] = BACKFILL_DAY) -> DataFrame:
    """The value rows of one day, recomputed from the state history leaves at the day's start."""
    h = History(spark, tables_dir)
    usable = h.readings_of(h.value_configs.select("tag_uuid"))
    return values.backfill_window(usable, h.boundaries, h.value_configs, day[0], day[1])


# Value reports --------------------------------------------------------------


def event_final_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final aggregate of each value config in each finished event, beside the event's name and times."""
    return History(spark, tables_dir).final_aggregates.select(
        "state_config_id", "events_id", "event_name", "ts_start", "ts_end", "value_config_id", "value_result", "value_count"
    )


def event_min_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest, largest and time-weighted mean held value per value config and finished event."""
    return History(spark, tables_dir).final_aggregates.select(
        "value_config_id", "events_id", "min_value", "max_value", "mean_value", "value_count"
    )


def latest_value_per_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest value row per value config and event, final or still running."""
    return values.latest_value_per_event(History(spark, tables_dir).value_rows())


def event_value_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per finished event with the final result of each of the group's ten slots as columns."""
    h = History(spark, tables_dir)
    return values.slot_pivot(h.events, h.final_aggregates, h.value_configs, tasks=h.point_tasks)


def event_over_event_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each final result against the previous same-named event of the same value config."""
    h = History(spark, tables_dir)
    return values.event_over_event_change(h.final_aggregates, h.point_tasks)


def sample_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time between consecutive usable readings of each configured value tag."""
    h = History(spark, tables_dir)
    return signals.sample_durations(h.signal, h.tag_widths)


def hourly_time_weighted_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly covered time and time-weighted mean of each value tag's step signal."""
    h = History(spark, tables_dir)
    return signals.hourly_time_weighted_mean(h.signal, PERIOD_START, PERIOD_END, h.tag_widths)


def daily_min_max_per_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily reading count, smallest and largest value per value tag."""
    return signals.daily_min_max(History(spark, tables_dir).signal, PERIOD_START, PERIOD_END)


def value_mean_by_state(spark: SparkSession, tables_dir: str, split_rows: int = timeline.TARGET_ROWS) -> DataFrame:
    """Time-weighted mean of each value config's signal over the time its group spent in each state."""
    h = History(spark, tables_dir, split_rows)
    return signals.value_mean_by_state(h.signal, h.events, h.value_configs, PERIOD_START, PERIOD_END, h.config_widths, h.tasks)


def sensor_shift_before_faults(spark: SparkSession, tables_dir: str, split_rows: int = timeline.TARGET_ROWS) -> DataFrame:
    """What announces a fault: each sensor's mean in the ten minutes before its machine's faults, and at other times."""
    h = History(spark, tables_dir, split_rows)
    return signals.shift_before_faults(
        h.signal, h.events, h.value_configs, PERIOD_START, PERIOD_END, widths=h.config_widths, tasks=h.tasks, event_tasks=h.event_tasks
    )


def value_tag_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which sensors of a machine move together: rank correlation of every two value tags, minute by minute."""
    pairs = signals.tag_pairs(Tables(spark, tables_dir).value_config)
    # Both tags of a pair have a row for each minute at most.
    tasks = timeline.task_count(2 * PERIOD_MINUTES * pairs.count())
    # Most minutes repeat the value before them, so only changes go to each pair.
    changes = signals.value_changes(resampled_values_per_minute(spark, tables_dir), PERIOD_START)
    return signals.rank_correlations(changes, pairs, tasks, held_to=PERIOD_END)


def value_at_event_start(spark: SparkSession, tables_dir: str, split_rows: int = timeline.TARGET_ROWS) -> DataFrame:
    """The value each value config held at the start of each event of its group (as-of join)."""
    h = History(spark, tables_dir, split_rows)
    return signals.value_at_event_start(h.signal, h.events, h.value_configs, h.config_widths)


def resampled_values_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each value tag's held value and its age at every minute of the period."""
    h = History(spark, tables_dir)
    return signals.resample(h.signal, PERIOD_START, PERIOD_MINUTES, widths=h.tag_widths, tasks=h.tasks)


def value_trailing_hour_mean(spark: SparkSession, tables_dir: str, split_rows: int = timeline.TARGET_ROWS) -> DataFrame:
    """At every reading, the time-weighted mean of the tag's signal over the hour before it."""
    h = History(spark, tables_dir, split_rows)
    return signals.trailing_mean(h.signal, MS_PER_HOUR, h.tag_widths, h.tasks)


def approx_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily reading count and approximate 50/90/99th percentiles per value tag."""
    return signals.approx_daily_quantiles(History(spark, tables_dir).signal, PERIOD_START, PERIOD_END)


def value_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings more than four deviations from their tag's hour-of-day norm of the first week."""
    return signals.anomaly_scores(History(spark, tables_dir).signal, PERIOD_START, TRAINING_END, PERIOD_END)


def changepoint_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments of stable level in each value tag's hourly signal (windowed z-test)."""
    return signals.changepoint_segments(hourly_time_weighted_mean(spark, tables_dir))


# Event reports --------------------------------------------------------------


def state_time_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time each machine spent in each state per UTC day, events split at midnight."""
    return periods.state_time_per_day(History(spark, tables_dir).events, PERIOD_START, PERIOD_END)


def state_share_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each machine's observed time spent in each state."""
    return periods.state_share_per_group(History(spark, tables_dir).events, PERIOD_START, PERIOD_END)


def state_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of transitions between consecutive events per machine, repeated labels included."""
    return History(spark, tables_dir).transition_counts


def longest_stops_top_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` longest finished stops or faults across the fleet, ranked."""
    return periods.longest_stops(History(spark, tables_dir).events, PERIOD_START, PERIOD_END, k)


def mean_time_between_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running time per fault per machine over the period."""
    return periods.mean_time_between_faults(History(spark, tables_dir).events, PERIOD_START, PERIOD_END)


def machines_in_state_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of machines in each state at the start of every minute."""
    return periods.machines_in_state_per_minute(History(spark, tables_dir).events, PERIOD_START, PERIOD_MINUTES)


def short_event_chatter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per machine, how many finished events lasted under ten seconds."""
    return periods.short_event_chatter(History(spark, tables_dir).events, PERIOD_START, PERIOD_END)


def label_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Back-to-back events of one machine with the same label merged into runs."""
    return periods.label_runs(History(spark, tables_dir).events)


def downtime_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily stopped or faulted time per machine, zero days included."""
    return periods.downtime_per_day(History(spark, tables_dir).events, PERIOD_START, PERIOD_END)


def event_duration_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished event durations per label in fixed buckets."""
    return periods.event_duration_histogram(History(spark, tables_dir).events, PERIOD_START, PERIOD_END)


def fleet_state_at_instant(spark: SparkSession, tables_dir: str, instant: int = SNAPSHOT_AT) -> DataFrame:
    """Each machine's state at one instant and how long it had lasted."""
    return periods.state_at_instant(History(spark, tables_dir).events, instant)


def open_events_now(spark: SparkSession, tables_dir: str, now: int = PERIOD_END) -> DataFrame:
    """Each machine's open event at the end of the data and its age."""
    return periods.open_events(History(spark, tables_dir).events, now)


def approx_event_duration_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of finished event durations per label."""
    return periods.approx_duration_percentiles(History(spark, tables_dir).events, PERIOD_START, PERIOD_END)


def state_stationary_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-run share of each state per machine from its transition chain."""
    h = History(spark, tables_dir)
    return models.state_stationary_distribution(h.events, h.transition_counts)


def next_state_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most likely next state per machine and current state, with its probability."""
    return models.next_state_prediction(History(spark, tables_dir).transition_counts)


def machine_state_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operating profiles: k-means clusters of machines by their time shares of the main states."""
    return models.machine_state_clusters(History(spark, tables_dir).events, PERIOD_START, PERIOD_END)


def event_duration_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast of each event's duration from its machine's and label's earlier events."""
    return models.event_duration_forecast(History(spark, tables_dir).events)


# Config and integrity -------------------------------------------------------


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Config and stored-event rows that break a declared or relied-on constraint."""
    t = Tables(spark, tables_dir)
    return integrity.constraint_violations(t.state_config, t.value_config, t.event_store)


def cascade_prune(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value configs and stored events a delete of their state config would cascade to."""
    t = Tables(spark, tables_dir)
    return integrity.cascade_prune(t.state_config, t.value_config, t.event_store)


def tag_group_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of machines linked by shared tags."""
    t = Tables(spark, tables_dir)
    return models.tag_group_components(t.state_config, t.value_config)


def config_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per machine: configured, reporting and silent tags."""
    t = Tables(spark, tables_dir)
    return quality.config_coverage(t.measurements, t.state_config, t.value_config)


# Data quality ---------------------------------------------------------------


def ingest_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings of every distinct decodable raw record."""
    from eventide.sources.payloads import decode_payloads, typed_readings

    return typed_readings(decode_payloads(readings.distinct_records(Tables(spark, tables_dir).payloads)))


def reading_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unusable raw record or landed reading with the first reason that applies."""
    t = Tables(spark, tables_dir)
    return quality.reading_rejects(t.payloads, t.measurements, t.state_config, t.value_config)


def late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings more than 2 s older than the newest earlier reading of their shard, with how late."""
    return quality.prefix_max_late(quality.timed_records(Tables(spark, tables_dir).measurements))


def late_readings_per_shard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shard, how many readings a 2 s watermark would drop and the largest lateness."""
    return quality.late_counts_per_shard(late_readings(spark, tables_dir))


def reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined records and readings counted per source and reason."""
    return quality.reject_counts(reading_rejects(spark, tables_dir))


def tag_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag: rows, replays, bad quality, bad time, non-numeric values and resends."""
    return quality.tag_quality_report(Tables(spark, tables_dir).measurements)


def duplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings delivered more than once, with copy counts and their seq range."""
    return quality.duplicate_readings(Tables(spark, tables_dir).measurements)


def lateness_by_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery delay per tag: exact p50, p99 and maximum, late and early counts."""
    return quality.lateness_by_tag(Tables(spark, tables_dir).measurements)


def clock_ahead_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings stamped more than a second after they arrived."""
    return quality.clock_ahead_readings(Tables(spark, tables_dir).measurements)


def recover_rejected_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings lost to a damaged time or tag id that can mean only one thing, repaired."""
    t = Tables(spark, tables_dir)
    return quality.recover_readings(t.measurements, t.state_config, t.value_config)


def unconfigured_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporting tags that match no configuration, with a near match by case and spaces."""
    t = Tables(spark, tables_dir)
    return quality.unconfigured_tags(t.measurements, t.state_config, t.value_config)


def stale_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Configured tags' last usable reading and silence at the end of the period."""
    t = Tables(spark, tables_dir)
    return quality.stale_tags(t.measurements, t.state_config, t.value_config, PERIOD_END)


def data_gaps(spark: SparkSession, tables_dir: str, split_rows: int = timeline.TARGET_ROWS) -> DataFrame:
    """Gaps over ten minutes between consecutive reading times of configured tags."""
    h = History(spark, tables_dir, split_rows)
    t = h.tables
    return quality.data_gaps(
        t.measurements, t.state_config, t.value_config, PERIOD_START, PERIOD_END, widths=h.tag_widths
    )


def reading_rate_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly readings per tag split by quality flag."""
    return quality.reading_rate_per_hour(Tables(spark, tables_dir).measurements, PERIOD_START, PERIOD_END)


def payload_shape_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily raw record counts by how they decode."""
    return quality.payload_shape_report(Tables(spark, tables_dir).payloads)


def approx_distinct_tags_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct reporting tags per hour (HyperLogLog++)."""
    return approx.approx_distinct_tags_per_hour(Tables(spark, tables_dir).measurements, PERIOD_START, PERIOD_END)


def heavy_hitter_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags sending at least one percent of all rows, with their share."""
    return approx.heavy_hitters(Tables(spark, tables_dir).measurements)


def reading_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A one-percent sample of the distinct readings, decided by a hash of ``seq``."""
    return approx.reading_sample(Tables(spark, tables_dir).measurements)

