"""The live job for every machine at once: one output that feeds the events table and the values table.

Machines with state labels and machines whose state is a number cut into bands go through the same steps. Each
micro-batch works out, for the machines it touched, every event change and value result from their earliest new
reading on, and stores them once. Both sinks then read these stored rows, so neither computes anything again.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators import config, events, outputs
from eventide.streaming.live import EVENTS_SCHEMA, REJECTS_SCHEMA, LiveJob, LiveJobSettings
from eventide.streaming.tables import BATCH_COL, KeyedLog, TailReplaceLog, TailUpsertLog

TOUCHED_SCHEMA = T.StructType([T.StructField("group_id", T.LongType()), T.StructField("start", T.LongType())])

# Takes a batch's rows, the time from which they replace each key's earlier rows, and the batch's number.
Sink = Callable[[DataFrame, DataFrame, int], None]


def table_sink(table: TailReplaceLog) -> Sink:
    """A sink that keeps its rows in a table of this library."""

    def write(rows: DataFrame, starts: DataFrame, batch_id: int) -> None:
        table.write_batch(rows, batch_id)
        table.write_starts(starts, batch_id)

    return write


class CombinedJob(LiveJob):
    """One micro-batch step of the job; ``output`` holds all rows, ``event_table`` and ``tables.values`` the sinks'.

    A sink of the caller's own takes the place of a table. It is called again with the same rows and number when
    a batch is repeated after a failure. Event rows are upserts on ``(state_config_id, ts_start)``; events of a
    machine from ``start`` on that are not among them no longer exist, since a late reading can move the start
    of a band. Rows without a known category, machine or start go to ``rejected`` with the reason.
    """

    def __init__(self, spark: SparkSession, settings: LiveJobSettings, event_sink: Sink | None = None, value_sink: Sink | None = None):
        super().__init__(spark, settings)

        def path(name: str) -> str:
            return os.path.join(settings.sink_dir, name)

        self.output = TailReplaceLog(path("output"), outputs.COMBINED_SCHEMA, "state_config_id", "caused_at")
        self.rejected = KeyedLog(path("output_rejects"), REJECTS_SCHEMA, ["source", "seq", "raw"])
        self.event_table = TailUpsertLog(path("event_table"), EVENTS_SCHEMA, "state_config_id", "ts_start")
        self.touched = KeyedLog(path("touched"), TOUCHED_SCHEMA, ["group_id"])
        self.event_sink = event_sink or table_sink(self.event_table)
        self.value_sink = value_sink or table_sink(self.tables.values)

    def _machines(self, state_config: DataFrame) -> DataFrame:
        self.bands = config.threshold_groups(state_config).cache()
        return super()._machines(state_config).unionByName(self.bands.select("group_id", "tag_uuid"))

    def _touched(self, good_fresh: DataFrame, batch_id: int) -> DataFrame:
        """As in the other jobs, but stored: the many steps that use it then read a small table.

        A cached table would bring the plan of everything before it into each of their plans, which
        takes most of the driver's memory.
        """
        found = super()._touched(good_fresh, batch_id)
        self.touched.write_batch(found, batch_id)
        found.unpersist()
        return self.touched.batches(self.spark).where(F.col(BATCH_COL) == batch_id).drop(BATCH_COL)

    def _derive(self, fresh: DataFrame, batch_id: int) -> None:
        good = fresh.where(F.col("q") & F.col("t").isNotNull())
        self._index_values(fresh, batch_id)
        touched, states = self._touched_states(good, batch_id)
        labelled = states.join(self.bands.select("group_id"), "group_id", "left_anti").select("group_id", "seq", "t", "v")
        banded = events.band_starts(states, self.bands).select("group_id", "seq", "t", F.col("name").alias("v"))
        boundaries = labelled.unionByName(banded).persist()

        landed = self.tables.readings.batches(self.spark).where(F.col(BATCH_COL) <= batch_id).drop(BATCH_COL)
        results = self._values(landed, good, boundaries, touched)
        results = results.join(self.value_configs.select("value_config_id", "group_id"), "value_config_id")
        rows = outputs.combined_rows(events.changelog_from_states(boundaries), results)
        starts = touched.select(F.col("group_id").alias("state_config_id"), "start")
        rows = rows.join(starts, "state_config_id", "left").where(F.coalesce(F.col("caused_at") >= F.col("start"), F.lit(True)))
        # Both tables come from one computation; its rows may be many, so they leave the memory to the tasks.
        rows = rows.drop("start").persist(StorageLevel.DISK_ONLY)
        kept, rejected = outputs.split_rejects(rows)
        self.output.write_batch(kept, batch_id)
        self.output.write_starts(starts, batch_id)
        raw = F.to_json(F.struct(*outputs.COMBINED_SCHEMA.names)).alias("raw")
        self.rejected.write_batch(rejected.select(F.lit("output").alias("source"), F.col("reading_seq").alias("seq"), "reason", raw), batch_id)
        rows.unpersist()

        stored = self.output.batches(self.spark).where(F.col(BATCH_COL) == batch_id)
        self.event_sink(outputs.route_events(stored), starts, batch_id)
        value_starts = self.value_configs.join(touched, "group_id").select("value_config_id", "start")
        self.value_sink(outputs.route_values(stored), value_starts, batch_id)
        for table in (boundaries, states):
            table.unpersist()
