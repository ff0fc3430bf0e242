"""Table writers: reruns change nothing; JDBC round trips on in-memory Derby."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

from compare import diff
from conftest import TRACE, TRACE_STATES, TRACE_VALUES, measurements, state_config, value_config
from pyspark.sql import functions as F

from eventide.operators import config, events, readings
from eventide.plans import sinks
from eventide.sources.tables import EVENTS_SCHEMA, VALUES_SCHEMA


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_merge_events_twice_is_idempotent(spark):
    folder = tempfile.mkdtemp(prefix="eventide-sinks-")
    try:
        stored = spark.createDataFrame(
            [(1, 1, "Old", 3000, 5000), (2, 1, "Older", 1000, 3000), (3, 1, "Dup", 1000, 2000)],
            "id bigint, state_config_id bigint, event_name string, ts_start bigint, ts_end bigint",
        )
        stored.write.parquet(os.path.join(folder, "store"))
        new = events.detect_events(
            readings.usable_readings(measurements(spark, TRACE)),
            config.discrete_groups(state_config(spark, TRACE_STATES)),
        )
        once = sinks.merge_events_into(spark, os.path.join(folder, "store"), new, os.path.join(folder, "once"))
        first = sorted(_rows(once), key=repr)
        assert (1, "Dup", 1000, 2000) in first and (1, "Idle", 3000, 7000) in first
        restored = spark.read.parquet(os.path.join(folder, "once")).withColumn("id", F.lit(0).cast("bigint"))
        restored.write.parquet(os.path.join(folder, "as_store"))
        twice = sinks.merge_events_into(spark, os.path.join(folder, "as_store"), new, os.path.join(folder, "twice"))
        assert sorted(_rows(twice), key=repr) == first
    finally:
        shutil.rmtree(folder)


def test_replace_days_only_touches_given_days(spark):
    folder = tempfile.mkdtemp(prefix="eventide-days-")
    try:
        day = 86_400_000
        base = spark.createDataFrame([(1, 0 * day + 5), (2, 1 * day + 5)], "v bigint, last_updated bigint")
        sinks.replace_days(spark, base, os.path.join(folder, "values"))
        sinks.replace_days(spark, spark.createDataFrame([(3, 1 * day + 7)], "v bigint, last_updated bigint"), os.path.join(folder, "values"))
        got = sorted(r.v for r in spark.read.parquet(os.path.join(folder, "values")).collect())
        assert got == [1, 3]
    finally:
        shutil.rmtree(folder)


def test_a_day_that_recomputes_to_nothing_ends_up_empty(spark, tmp_path):
    day, path = 86_400_000, str(tmp_path / "values")
    sinks.replace_days(spark, spark.createDataFrame([(1, 5), (2, day + 5)], "v bigint, last_updated bigint"), path)
    again = spark.createDataFrame([(3, 7)], "v bigint, last_updated bigint")
    sinks.replace_days(spark, again, path, days=[dt.date(1970, 1, 1), dt.date(1970, 1, 2)])
    assert [r.v for r in spark.read.parquet(path).collect()] == [3]


def test_backfilled_day_takes_the_place_of_stored_rows(spark, tmp_path):
    tables, path = str(tmp_path), str(tmp_path / "values")
    day, start = dt.date(2026, 3, 2), 1_772_409_600_000
    readings_of_day = [(1, "S", "Idle", True, start - 50), (2, "A", "1", True, start - 40), (3, "A", "3", True, start + 10)]
    measurements(spark, readings_of_day).write.parquet(f"{tables}/measurements.parquet")
    state_config(spark, TRACE_STATES).write.parquet(f"{tables}/state_config.parquet")
    value_config(spark, TRACE_VALUES).write.parquet(f"{tables}/value_config.parquet")
    columns = ("value_config_id", "value_result", "last_updated", "value_count")
    stale = spark.createDataFrame([(10, "x", 9.0, t, 1, False, t) for t in (start - 1, start + 1)], VALUES_SCHEMA)
    sinks.replace_days(spark, stale, path)
    for _ in range(2):
        sinks.store_backfilled_day(spark, tables, path, day)
        assert sorted(_rows(spark.read.parquet(path).select(*columns))) == [(10, 1.0, start + 10, 1), (10, 9.0, start - 1, 1)]
    sinks.store_backfilled_day(spark, tables, path, dt.date(2026, 3, 3))
    assert spark.read.parquet(path).count() == 2


def test_value_rows_are_appended_once_by_all_their_keys(spark, tmp_path):
    schema = "value_config_id long, reading_seq long, is_final boolean, x int"
    rows = [(1, 5, False, 0), (1, 5, True, 1), (2, 5, True, 2), (2, None, True, 3)]
    key = ("value_config_id", "reading_seq", "is_final")
    for count in (2, 4, 4):
        sinks.append_missing(spark, spark.createDataFrame(rows[:count], schema), str(tmp_path / "v"), key)
        assert sorted(r["x"] for r in spark.read.parquet(str(tmp_path / "v")).collect()) == list(range(count))


def test_jdbc_config_read_and_event_upsert_on_embedded_derby(spark):
    url = "jdbc:derby:memory:eventide_test;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    state_config(spark, TRACE_STATES).write.mode("overwrite").jdbc(url, "STATE_CONFIG", properties=props)
    cfg = sinks.read_jdbc_table(spark, url, "STATE_CONFIG", props)
    assert _rows(cfg.select("id", "tag_uuid")) == [(1, "S")]

    spark.createDataFrame([(1, "Old", 9000, None)], EVENTS_SCHEMA).write.mode("overwrite").jdbc(url, "EVENTS", properties=props)
    new = events.detect_events(readings.usable_readings(measurements(spark, TRACE)), config.discrete_groups(cfg))
    sinks.upsert_events_jdbc(spark, new, url, "EVENTS", props)
    sinks.upsert_events_jdbc(spark, new, url, "EVENTS", props)
    got = spark.read.jdbc(url, "EVENTS", properties=props)
    assert not diff(_rows(got), [(1, "Idle", 3000, 7000), (1, "Running", 7000, 9000), (1, "Running", 9000, None)])


def test_pruned_config_drops_dangling_rows_and_reruns_identically(spark):
    from conftest import event_store

    folder = tempfile.mkdtemp(prefix="eventide-prune-")
    try:
        states = state_config(spark, TRACE_STATES)
        values_cfg = value_config(spark, [(10, 1, "A", "mean", None, 0), (11, 7, "B", "mean", None, 1)])
        stored = event_store(spark, [(1, 1, "Idle", 3000, 7000), (2, 7, "Gone", 1000, None)])
        for _ in range(2):
            sinks.write_pruned_config(states, values_cfg, stored, folder)
            kept_values = sorted(r.id for r in spark.read.parquet(os.path.join(folder, "value_config.parquet")).collect())
            kept_events = sorted(r.id for r in spark.read.parquet(os.path.join(folder, "event_store.parquet")).collect())
            assert kept_values == [10] and kept_events == [1]
    finally:
        shutil.rmtree(folder)
