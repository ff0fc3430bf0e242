"""The live job: raw payload stream in, events, values and live reports out.

Structured Streaming reads the payload files with a fixed schema and hands
each micro-batch to ``foreachBatch``. Late readings are the normal case (up to
hours), so instead of dropping them behind a watermark every output is a
replay-safe table (``eventide.streaming.tables``) that the batch corrects:

1. Decode; undecodable records go to the rejects table with a reason.
2. Land the batch's records that no earlier batch landed (by ``seq``).
3. For the groups and tags the batch touched, recompute only what the new
   readings can change and upsert it: events of touched groups (from their
   state readings), value rows from each group's earliest new reading on
   (history enters through carried aggregates), hourly means from the hour
   of the earliest new reading on.
4. Counts (per minute, per ten-minute quality window) are merged as deltas.

Every write goes to the batch's own folder with overwrite, and the source
offsets live in the checkpoint, so a restart re-runs at most the last batch
and rewrites the same rows: no loss and no duplicates. Config is a snapshot
taken when the job starts; ``eventide.streaming.changing_config`` follows changes.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.columns import MS_PER_HOUR, MS_PER_MINUTE, floor_to, ms_to_timestamp
from eventide.operators import config, events, periods, quality, readings, signals, values
from eventide.operators.config import join_config
from eventide.sources.payloads import decode_payloads, typed_readings
from eventide.sources.tables import PAYLOADS_SCHEMA, VALUES_SCHEMA
from eventide.streaming.tables import AdditiveLog, FirstLog, GroupReplaceLog, KeyedLog, TailReplaceLog

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("shard", T.StringType()),
        T.StructField("arrival", T.TimestampType()),
        T.StructField("id", T.StringType()),
        T.StructField("v", T.StringType()),
        T.StructField("q", T.BooleanType()),
        T.StructField("t", T.LongType()),
        T.StructField("t_day", T.LongType()),
    ]
)
VALUE_INDEX_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("t_day", T.LongType()),
        T.StructField("t", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("x", T.DoubleType()),
    ]
)
REJECTS_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("raw", T.StringType()),
    ]
)
EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("state_config_id", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("ts_start", T.LongType()),
        T.StructField("ts_end", T.LongType()),
    ]
)
BOARD_SCHEMA = T.StructType(
    [
        T.StructField("state_config_id", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("ts_start", T.LongType()),
    ]
)
ALERTS_SCHEMA = T.StructType(
    [
        T.StructField("state_config_id", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("ts_start", T.LongType()),
        T.StructField("alert_at", T.LongType()),
        T.StructField("active", T.BooleanType()),
    ]
)
MINUTE_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("minute", T.TimestampType()),
        T.StructField("readings", T.LongType()),
        T.StructField("good", T.LongType()),
    ]
)
QUALITY_WINDOWS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("readings", T.LongType()),
        T.StructField("bad", T.LongType()),
    ]
)
HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("hour", T.TimestampType()),
        T.StructField("covered_ms", T.LongType()),
        T.StructField("tw_mean", T.DoubleType()),
    ]
)
STATE_HOURS_SCHEMA = T.StructType(
    [
        T.StructField("state_config_id", T.LongType()),
        T.StructField("hour", T.TimestampType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("duration_ms", T.LongType()),
    ]
)
STATE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("t", T.LongType()),
        T.StructField("v", T.StringType()),
    ]
)
DEDUP_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("v", T.StringType()),
        T.StructField("q", T.BooleanType()),
        T.StructField("t", T.LongType()),
        T.StructField("arrival", T.TimestampType()),
    ]
)

SHARD_HIGH_SCHEMA = T.StructType([T.StructField("shard", T.StringType()), T.StructField("high", T.LongType())])
LATE_SCHEMA = T.StructType(
    [
        T.StructField("shard", T.StringType()),
        T.StructField("late_readings", T.LongType()),
        T.StructField("max_lateness_ms", T.LongType()),
    ]
)

ALL_OUTPUTS = (
    "late",
    "events",
    "values",
    "board",
    "alerts",
    "minute_counts",
    "quality_windows",
    "hourly",
    "state_hours",
    "dedup",
)

QUALITY_WINDOW_MS = 600_000
DAY_MS = 86_400_000


def _day(t):
    return F.floor(t / F.lit(DAY_MS)).cast("bigint")
LONG_EVENT_MS = 1_800_000
DOWN_STATES = ("Stopped", "Fault")


@dataclass
class LiveJobSettings:
    """Where the live job reads and writes, and its report parameters.

    ``period_start``/``period_end`` bound the hourly reports; an open event is
    taken to last until ``period_end``. ``source`` is the folder (or single file) of
    raw payloads in Parquet, or any streaming DataFrame with their columns. The config
    tables are Parquet paths or DataFrames, read from a database for example.
    """

    source: str | DataFrame
    state_config: str | DataFrame
    value_config: str | DataFrame
    sink_dir: str
    checkpoint_dir: str
    outputs: tuple[str, ...] = ALL_OUTPUTS
    period_start: int = 1_772_323_200_000
    period_end: int = 1_773_187_200_000
    allowed_disorder_ms: int = 2_000
    max_files_per_trigger: int | None = None


class LiveTables:
    """The tables one live job maintains below ``sink_dir``."""

    def __init__(self, sink_dir: str):
        def p(name: str) -> str:
            return os.path.join(sink_dir, name)

        # Landed readings, partitioned by UTC day of their time so that a batch
        # reads only the days its late readings can change.
        self.readings = KeyedLog(p("readings"), READINGS_SCHEMA, ["seq"], partition_by=["t_day"])
        # Last numeric reading per value tag and day: what truncated history leaves.
        self.value_index = KeyedLog(p("value_index"), VALUE_INDEX_SCHEMA, ["id", "t_day"])
        # Good-quality labelled readings of group state tags: a small share of all
        # readings, enough to rebuild any group's events and boundaries.
        self.state_log = KeyedLog(p("state_log"), STATE_LOG_SCHEMA, ["group_id", "seq"])
        self.rejects = KeyedLog(p("rejects"), REJECTS_SCHEMA, ["source", "seq"])
        self.events = KeyedLog(p("events"), EVENTS_SCHEMA, ["state_config_id", "ts_start"])
        self.values = TailReplaceLog(p("values"), VALUES_SCHEMA, "value_config_id", "last_updated")
        self.board = KeyedLog(p("board"), BOARD_SCHEMA, ["state_config_id"])
        self.alerts = KeyedLog(p("alerts"), ALERTS_SCHEMA, ["state_config_id", "ts_start"])
        self.minute_counts = AdditiveLog(p("minute_counts"), MINUTE_COUNTS_SCHEMA, ["id", "minute"])
        self.quality_windows = AdditiveLog(p("quality_windows"), QUALITY_WINDOWS_SCHEMA, ["id", "window_start"])
        self.hourly = KeyedLog(p("hourly"), HOURLY_SCHEMA, ["id", "hour"])
        self.state_hours = GroupReplaceLog(
            p("state_hours"), STATE_HOURS_SCHEMA, ["state_config_id", "hour", "event_name"], ["state_config_id"]
        )
        self.dedup = FirstLog(p("dedup"), DEDUP_SCHEMA, ["id", "t", "v"], "seq")
        self.shard_high = KeyedLog(p("shard_high"), SHARD_HIGH_SCHEMA, ["shard"])
        self.late = AdditiveLog(p("late"), LATE_SCHEMA, ["shard"], maxima=["max_lateness_ms"])


def payload_stream(spark: SparkSession, source: str | DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw payloads as a stream with a fixed schema.

    ``source`` is a streaming DataFrame from any source (a broker, say), which is used as it is, or
    the path of a Parquet table: a folder of part files or a single file.
    """
    if isinstance(source, DataFrame):
        return source.select(*[F.col(f.name).cast(f.dataType) for f in PAYLOADS_SCHEMA.fields])
    reader = spark.readStream.schema(PAYLOADS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, _, name = source.rstrip("/").rpartition("/")
    files = spark.read.schema(PAYLOADS_SCHEMA).parquet(source).inputFiles()
    if len(files) == 1 and files[0].rpartition("/")[2] == name:
        # A stream reads folders; a single file is picked from its own by name.
        return reader.option("pathGlobFilter", name).parquet(folder or "/")
    return reader.parquet(source)


class LiveJob:
    """One micro-batch step of the live job, applied through ``foreachBatch``."""

    def __init__(self, spark: SparkSession, settings: LiveJobSettings):
        self.spark = spark
        self.s = settings
        self.tables = LiveTables(settings.sink_dir)
        self._use_config(*self._read_config())

    def _read_config(self) -> list[DataFrame]:
        """The two config tables as they are now."""
        tables = (self.s.state_config, self.s.value_config)
        return [table if isinstance(table, DataFrame) else self.spark.read.parquet(table) for table in tables]

    def _use_config(self, state_config: DataFrame, value_config: DataFrame) -> None:
        """Keep what the steps need of the config, until it is set again."""
        self.groups = self._machines(state_config).cache()
        self.value_configs = config.valid_value_configs(value_config, self.groups).cache()
        self.value_tags = value_config.select("tag_uuid").distinct().cache()
        self.group_tags = (
            self.groups.select("group_id", "tag_uuid")
            .unionByName(self.value_configs.select("group_id", "tag_uuid"))
            .distinct()
            .cache()
        )

    def _machines(self, state_config: DataFrame) -> DataFrame:
        """The groups this job follows, with their state tags."""
        return config.discrete_groups(state_config)

    def _addressed(self, typed: DataFrame) -> DataFrame:
        """Readings under the ids by which the config knows them."""
        return typed

    def take_over(self, states: DataFrame) -> None:
        """Start from history: state readings ``(group_id, seq, t, v)`` that came before the stream.

        They and their events are stored as a batch before the first, so each machine's open event ends at its
        next live reading, and a late live reading still finds its place among older ones. Their ``seq`` must
        lie below those of the stream. Taking over the same history again changes nothing.
        """
        self.tables.state_log.write_batch(states, -1)
        stored = self.tables.state_log.batches(self.spark).where("batch_id = -1")
        self.tables.events.write_batch(events.events_from_starts(stored.withColumnRenamed("v", "name")), -1)

    # Steps ---------------------------------------------------------------

    def process(self, batch: DataFrame, batch_id: int) -> None:
        decoded = decode_payloads(batch.dropDuplicates(["seq"])).persist()
        try:
            self._step(decoded, batch_id)
        finally:
            decoded.unpersist()

    def _step(self, decoded: DataFrame, batch_id: int) -> None:
        t = self.tables
        rejects = decoded.where(~F.col("decodable")).select(
            F.lit("payloads").alias("source"), "seq", F.lit("undecodable").alias("reason"), F.col("data").alias("raw")
        )
        t.rejects.write_batch(rejects, batch_id)

        typed = self._addressed(typed_readings(decoded)).withColumn("t_day", _day(F.col("t")))
        seq_range = typed.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
        if seq_range["lo"] is None:
            return
        earlier = t.readings.batches(self.spark).where(
            (F.col("batch_id") < batch_id) & F.col("seq").between(seq_range["lo"], seq_range["hi"])
        ).select("seq")
        fresh = typed.join(earlier, "seq", "left_anti").persist()
        try:
            t.readings.write_batch(fresh, batch_id)
            self._derive(fresh, batch_id)
        finally:
            fresh.unpersist()

    def _derive(self, fresh: DataFrame, batch_id: int) -> None:
        t, s, out = self.tables, self.s, set(self.s.outputs)
        if "minute_counts" in out:
            minute = F.col("t") - F.pmod(F.col("t"), F.lit(MS_PER_MINUTE))
            t.minute_counts.write_batch(
                fresh.groupBy("id", ms_to_timestamp(minute).alias("minute")).agg(
                    F.count(F.lit(1)).alias("readings"), F.count(F.when(F.col("q"), 1)).alias("good")
                ),
                batch_id,
            )
        if "quality_windows" in out:
            window = F.col("t") - F.pmod(F.col("t"), F.lit(QUALITY_WINDOW_MS))
            t.quality_windows.write_batch(
                fresh.groupBy("id", ms_to_timestamp(window).alias("window_start")).agg(
                    F.count(F.lit(1)).alias("readings"),
                    F.count(F.when(~F.coalesce(F.col("q"), F.lit(False)), 1)).alias("bad"),
                ),
                batch_id,
            )
        if "dedup" in out:
            self._dedup(fresh, batch_id)
        if "late" in out:
            self._late(fresh, batch_id)

        if out & {"values", "hourly"}:
            self._index_values(fresh, batch_id)
        needs_history = out & {"events", "values", "board", "alerts", "state_hours", "hourly"}
        if not needs_history:
            return
        landed = t.readings.batches(self.spark).where(F.col("batch_id") <= batch_id).drop("batch_id")
        good_fresh = fresh.where(F.col("q") & F.col("t").isNotNull())

        if out & {"events", "values", "board", "alerts", "state_hours"}:
            touched, states = self._touched_states(good_fresh, batch_id)
            new_events = events.events_from_starts(states.withColumnRenamed("v", "name")).persist()
            # Earlier events than the one before the first new reading stay as they are.
            changed = new_events.join(touched.withColumnRenamed("group_id", "state_config_id"), "state_config_id").where(
                F.col("ts_end").isNull() | (F.col("ts_end") >= F.col("start"))
            )
            if "events" in out:
                t.events.write_batch(changed, batch_id)
            if "board" in out:
                t.board.write_batch(new_events.where(F.col("ts_end").isNull()).drop("ts_end"), batch_id)
            if "alerts" in out:
                length = F.coalesce(F.col("ts_end"), F.lit(s.period_end)) - F.col("ts_start")
                t.alerts.write_batch(
                    changed.where(F.col("event_name").isin(*DOWN_STATES)).select(
                        "state_config_id",
                        "event_name",
                        "ts_start",
                        (F.col("ts_start") + LONG_EVENT_MS).alias("alert_at"),
                        (length > LONG_EVENT_MS).alias("active"),
                    ),
                    batch_id,
                )
            if "state_hours" in out:
                hours = periods.state_time_per_period(new_events, s.period_start, s.period_end, MS_PER_HOUR)
                t.state_hours.write_batch(
                    hours.select("state_config_id", ms_to_timestamp("bucket").alias("hour"), "event_name", "duration_ms"),
                    batch_id,
                )
            if "values" in out:
                t.values.write_batch(self._values(landed, good_fresh, states, touched), batch_id)
                starts = self.value_configs.join(touched, "group_id").select("value_config_id", "start")
                t.values.write_starts(starts, batch_id)
            new_events.unpersist()
            states.unpersist()
            touched.unpersist()

        if "hourly" in out:
            self._hourly(landed, good_fresh, batch_id)

    def _index_values(self, fresh: DataFrame, batch_id: int) -> None:
        """Note the last value of each value tag and day."""
        good = fresh.where(F.col("q") & F.col("t").isNotNull()).select("seq", "id", "v", "t")
        last = F.max(F.struct("t", "seq", "x")).alias("r")
        days = signals.value_tag_readings(good, self.value_tags).groupBy("id", _day(F.col("t")).alias("t_day")).agg(last)
        self.tables.value_index.write_batch(days.select("id", "t_day", "r.t", "r.seq", "r.x"), batch_id)

    def _touched(self, good_fresh: DataFrame, batch_id: int) -> DataFrame:
        """The groups with new readings, each with the time of its earliest: ``(group_id, start)``."""
        tagged = good_fresh.join(self.group_tags.withColumnRenamed("tag_uuid", "id"), "id")
        return tagged.groupBy("group_id").agg(F.min("t").alias("start")).persist()

    def _touched_states(self, good_fresh: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """The groups with new readings, each with its earliest, and all their state readings so far."""
        log = self.tables.state_log
        log.write_batch(events.state_readings(good_fresh.select("seq", "id", "v", "t"), self.groups), batch_id)
        touched = self._touched(good_fresh, batch_id)
        # Events and boundaries come from the state log, not from all readings.
        states = (
            log.batches(self.spark)
            .where(F.col("batch_id") <= batch_id)
            .join(touched.select("group_id"), "group_id", "left_semi")
            .groupBy("group_id", "t", "v")
            .agg(F.min("seq").alias("seq"))
        ).persist()
        return touched, states

    def _values(self, landed: DataFrame, good_fresh: DataFrame, states: DataFrame, touched: DataFrame) -> DataFrame:
        """Value rows of the touched groups from each group's earliest new reading on.

        A group's rows from ``start`` on depend on history only through its last
        boundary ``E`` before ``start`` and the value held then. So landed
        readings are read from the earliest such boundary's day on (partition
        pruning), and every config gets one summary point for the time before:
        its tag's last reading from the per-day index. Groups without any
        boundary before ``start`` still accumulate since their seed; they read
        their tags' whole history.
        """
        vcs = self.value_configs.join(touched.select("group_id"), "group_id", "left_semi")
        order = F.struct("t", "seq")
        edges = (
            states.join(touched, "group_id")
            .where(F.col("t") < F.col("start"))
            .groupBy("group_id")
            .agg(F.max(order).alias("_edge"))
        )
        # One small job answers both: the earliest boundary day, and whether any
        # touched group has no boundary before its new readings.
        stats = (
            touched.join(edges, "group_id", "left")
            .agg(F.min(_day(F.col("_edge.t"))).alias("lo"), F.count(F.when(F.col("_edge").isNull(), 1)).alias("open"))
            .first()
        )
        lo_day = stats["lo"]
        good = landed.where(F.col("q") & F.col("t").isNotNull())
        parts = []
        if stats["open"]:
            # Without any boundary to look for, these are all touched groups.
            unbounded = touched if lo_day is None else touched.join(edges, "group_id", "left_anti")
            # No boundary before the new readings: nothing to carry, so the plain
            # timeline of these configs, kept from each group's start on.
            cfg = vcs.join(unbounded.select("group_id"), "group_id", "left_semi")
            usable = readings.dedupe_readings(readings.readings_of_tags(good.select("seq", "id", "v", "t"), cfg))
            rows = values.event_value_results(usable, states, cfg, detail=True)
            kept = join_config(rows, unbounded.select("group_id", "start"), "group_id")
            parts.append(kept.where(F.col("last_updated") >= F.col("start")).select(*values.VALUES_COLUMNS))
        if lo_day is not None:
            bounded = touched.join(edges.select("group_id"), "group_id", "left_semi") if stats["open"] else touched
            cfg = vcs.join(bounded.select("group_id"), "group_id", "left_semi")
            recent = good.where(F.col("t_day") >= lo_day).select("seq", "id", "v", "t")
            usable = readings.dedupe_readings(readings.readings_of_tags(recent, cfg))
            index = self.tables.value_index.batches(self.spark).where(F.col("t_day") < lo_day)
            prior = (
                index.groupBy("id")
                .agg(F.max(F.struct("t", "seq", "x")).alias("r"))
                .select("id", "r.seq", "r.t", F.col("r.x").cast("string").alias("v"))
            )
            # A prior point only stands in for the history before ``lo_day``; it never yields a row.
            parts.append(values.recompute_from(usable.unionByName(prior.select("seq", "id", "v", "t")), states, cfg, bounded))
        out = self.spark.createDataFrame([], VALUES_SCHEMA)
        for part in parts:
            out = out.unionByName(part)
        return out

    def _hourly(self, landed: DataFrame, good_fresh: DataFrame, batch_id: int) -> None:
        """Recompute hourly means of touched value tags from the hour of the first new reading on.

        A reading changes the step signal from its own time on. Landed readings are
        read once, from the earliest such day on (partition pruning); the value held
        before that day enters through the per-(tag, day) last-value index.
        """
        s = self.s
        cut = (
            signals.value_tag_readings(good_fresh.select("seq", "id", "v", "t"), self.value_tags)
            .groupBy("id")
            .agg(F.min(floor_to("t", MS_PER_HOUR)).alias("_cut"))
        ).persist()
        day = cut.agg(F.min(_day(F.col("_cut")))).first()[0]
        if day is None:
            self.tables.hourly.write_batch(self.spark.createDataFrame([], HOURLY_SCHEMA), batch_id)
            cut.unpersist()
            return
        tags = self.value_tags.join(cut.select(F.col("id").alias("tag_uuid")), "tag_uuid", "left_semi")
        recent = landed.where(F.col("q") & F.col("t").isNotNull() & (F.col("t_day") >= day)).select("seq", "id", "v", "t")
        usable = readings.dedupe_readings(readings.readings_of_tags(recent, tags))
        before = (
            self.tables.value_index.batches(self.spark)
            .where(F.col("t_day") < day)
            .join(cut.select("id"), "id", "left_semi")
            .groupBy("id")
            .agg(F.max(F.struct("t", "seq", "x")).alias("r"))
            .select("id", "r.seq", "r.t", "r.x")
        )
        signal = signals.value_tag_readings(usable, self.value_tags).unionByName(before).join(cut, "id")
        # Of the readings before the cut only the last one's value holds beyond it.
        following = F.lead("t").over(Window.partitionBy("id").orderBy("t", "seq"))
        reaches = (F.col("t") >= F.col("_cut")) | F.col("_next").isNull() | (F.col("_next") > F.col("_cut"))
        window = signal.withColumn("_next", following).where(reaches).select("id", "seq", "t", "x")
        hourly = signals.hourly_time_weighted_mean(window, s.period_start, s.period_end)
        hourly = hourly.join(cut, "id").where(F.unix_millis("hour") >= F.col("_cut")).drop("_cut")
        self.tables.hourly.write_batch(hourly, batch_id)
        cut.unpersist()

    def _late(self, fresh: DataFrame, batch_id: int) -> None:
        """Count, per shard, the records a watermark allowing ``allowed_disorder_ms`` would drop.

        A record is late when its time is that much older than the newest time
        of the shard's earlier records (by ``seq``), earlier batches included
        through a per-shard high-water mark.
        """
        before = self.tables.shard_high.batches(self.spark).where(F.col("batch_id") < batch_id)
        start_high = before.groupBy("shard").agg(F.max("high").alias("high"))
        late = quality.prefix_max_late(
            fresh.withColumnRenamed("t", "t_ms"), self.s.allowed_disorder_ms, start_high=start_high
        )
        self.tables.late.write_batch(
            late.groupBy("shard").agg(
                F.count(F.lit(1)).alias("late_readings"), F.max("lateness_ms").alias("max_lateness_ms")
            ),
            batch_id,
        )
        self.tables.shard_high.write_batch(fresh.groupBy("shard").agg(F.max("t").alias("high")), batch_id)

    def _dedup(self, fresh: DataFrame, batch_id: int) -> None:
        """The batch's first record of every ``(id, t, v)``; the table keeps the first of all batches."""
        first = fresh.groupBy("id", "t", "v").agg(F.min_by(F.struct("seq", "q", "arrival"), F.col("seq")).alias("_r"))
        self.tables.dedup.write_batch(first.select("_r.seq", "id", "v", "_r.q", "t", "_r.arrival"), batch_id)


def run_live_job(spark: SparkSession, settings: LiveJobSettings, available_now: bool = True, processing_time: str | None = None):
    """Start the live job. With ``available_now`` it processes what is there and stops."""
    return run_job(LiveJob(spark, settings), available_now, processing_time)


def run_job(job: LiveJob, available_now: bool = True, processing_time: str | None = None):
    """Start a job's stream, which goes on where its checkpoint ends; returns the query and the job's tables."""
    settings = job.s
    writer = (
        payload_stream(job.spark, settings.source, settings.max_files_per_trigger)
        .writeStream.foreachBatch(job.process)
        .option("checkpointLocation", settings.checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query, job.tables


def merged_events(spark: SparkSession, tables: LiveTables, event_store: DataFrame) -> DataFrame:
    """The stored events table after the live job's upserts."""
    return events.merge_events(event_store, tables.events.read(spark))
