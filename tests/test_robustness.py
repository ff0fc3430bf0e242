"""Cases that once broke: stray times, many-file tables, late copies, long chains and odd labels.

All readings, tags and labels are made up for the tests.
"""

from __future__ import annotations

import json
import os
import re

import pyarrow.parquet as pq
import pytest
from conftest import measurements, payloads, state_config, value_config
from pyspark.sql import functions as F

from eventide.operators import graph, models, quality, signals, timeline, values
from eventide.plans import batch
from eventide.sources.payloads import decode_payloads, typed_readings

T0 = 1_772_323_200_000


def write_tables(spark, folder, records, files):
    """A folder of tables for the live job: one machine with state tag S and value tag A."""
    state_config(spark, [(1, "S", "discrete", None)]).write.parquet(f"{folder}/state_config.parquet")
    value_config(spark, [(10, 1, "A", "mean", None, 0)]).write.parquet(f"{folder}/value_config.parquet")
    frame = payloads(spark, records)
    if files > 1:
        frame.repartition(files).write.parquet(f"{folder}/payloads.parquet")
    else:
        pq.write_table(frame.toArrow(), f"{folder}/payloads.parquet")


def reading(seq, tag, value, t):
    return seq, json.dumps({"id": tag, "v": value, "q": True, "t": t})


def test_stray_time_leaves_buckets_even(spark):
    rows = [("A", T0 + 60_000 * i) for i in range(9000)] + [("A", 0), ("A", 10**17)]
    readings = spark.createDataFrame(rows, "id string, t long")
    widths = timeline.key_widths(timeline.tag_volume(readings), "id", 500)
    buckets = readings.join(widths, "id").groupBy(F.floor(F.col("t") / F.col("bucket_ms"))).count()
    assert buckets.agg(F.max("count")).first()[0] <= 1000


def test_split_timelines_are_shuffled_once(spark):
    rows = [("A", i, T0 + 1000 * i, float(i)) for i in range(100)]
    readings = spark.createDataFrame(rows, "id string, seq long, t long, x double")
    widths = spark.createDataFrame([("A", 16_384)], "id string, bucket_ms long")
    carried = timeline.carry_and_next(readings, "id", ["t", "seq"], {"last": "x"}, widths, tasks=4)
    assert sorted((r.seq, r.last, r.next_t) for r in carried.collect()) == [
        (i, float(i), T0 + 1000 * (i + 1) if i < 99 else None) for i in range(100)
    ]
    executed = carried._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert re.search("ReusedExchange .*hashpartitioning", executed)


def test_choosing_widths_scans_the_readings_once(spark, tmp_path):
    folder = str(tmp_path)
    measurements(spark, [(i, "A", str(i), True, T0 + 1000 * i) for i in range(50)]).write.parquet(f"{folder}/measurements.parquet")
    volume = batch.History(spark, folder).tag_volume
    assert [tuple(r) for r in volume.collect()] == [("A", 50, 50)]
    assert not any("measurements" in f for f in volume.inputFiles())


def test_values_of_other_types_do_not_decode(spark):
    texts = ['{"id":"A","v":true,"t":1}', '{"id":"A","v":{"x":1},"t":1}', '{"id":"A","v":[1],"t":1}']
    good = ['{"id":"A","v":null,"t":1}', '{"id":"A","t":1}', '{"id":"A","v":1.5,"t":1}', '{"id":"A","v":"x","t":1}']
    decoded = typed_readings(decode_payloads(payloads(spark, list(enumerate(texts + good)))))
    assert sorted(row["seq"] for row in decoded.collect()) == [3, 4, 5, 6]


def test_near_match_ignores_all_white_space(spark):
    rows = measurements(spark, [(1, "tag-1\t", "1", True, 1), (2, " TAG-1", "1", True, 2)])
    found = quality.unconfigured_tags(rows, state_config(spark, [(1, "tag-1", "discrete", None)]), value_config(spark, []))
    assert {row["near_match"] for row in found.collect()} == {"tag-1"}


def test_components_follow_long_chains(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901), (5, 5), (None, 3)], "a long, b long")
    found = {row["node"]: row["component"] for row in graph.connected_components(edges, "a", "b").collect()}
    assert found == {i: 0 for i in range(301)} | {900: 900, 901: 900}
    machines = state_config(spark, [(i, f"S{i}", "discrete", None) for i in range(150)])
    shared = value_config(spark, [(i, i // 2 + i % 2, f"V{i // 2}", "mean", None, 0) for i in range(298)])
    sizes = models.tag_group_components(machines, shared).select("component", "size").distinct().collect()
    assert [tuple(row) for row in sizes] == [(0, 150)]


EVENTS = "state_config_id long, event_name string, ts_start long, ts_end long"


def test_forecast_with_far_and_late_events(spark):
    day = 86_400_000
    rows = [(1, "Run", 0, 100), (2, "Run", 800 * day, None), (3, "Run", 10**18, None), (4, "Run", 50, None)]
    found = models.event_duration_forecast(spark.createDataFrame(rows, EVENTS)).collect()
    assert {row["state_config_id"]: row["forecast_ms"] for row in found} == {1: None, 2: 100.0, 3: 100.0, 4: None}


def test_clusters_with_a_state_named_other(spark):
    rows = [(i, "other" if i % 2 else f"state {i}", T0, T0 + 1000) for i in range(12)]
    found = models.machine_state_clusters(spark.createDataFrame(rows, EVENTS), T0, T0 + 1000).collect()
    assert {row["state_config_id"]: row["dominant_state"] for row in found} == {row[0]: row[1] for row in rows}
    assert len({row["cluster"] for row in found if row["state_config_id"] % 2}) == 1


def test_more_rows_get_more_tasks_and_not_larger_ones():
    assert timeline.task_count(None) is None and timeline.task_count(1_000) is None
    for rows in (5_000_000, 300_000_000):
        assert rows / timeline.task_count(rows) <= timeline.TARGET_ROWS / 2 <= 250_000


REPORTS = {
    "events": lambda h: h.events,
    "finals": lambda h: h.final_aggregates,
    "phases": lambda h: signals.phases_around_faults(h.events, T0, T0 + 10**6, 5_000, tasks=h.event_tasks),
    "pivot": lambda h: values.slot_pivot(h.events, h.final_aggregates, h.value_configs, tasks=h.point_tasks),
    "change": lambda h: values.event_over_event_change(h.final_aggregates, h.point_tasks),
    "rows": lambda h: h.value_rows(),
    "first slot": lambda h: h.value_rows(close=values.CLOSE_FIRST_SLOT),
    "trailing": lambda h: signals.trailing_mean(h.signal, 60_000, h.tag_widths, h.tasks),
    "minutes": lambda h: signals.resample(h.signal, T0, 10, widths=h.tag_widths, tasks=h.tasks),
}
SPLIT = ["events", "rows", "first slot", "trailing", "minutes"]


@pytest.fixture
def large_joins(spark):
    """Joins as for tables too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("report, split_rows", [*[(r, 10) for r in SPLIT], *[(r, timeline.TARGET_ROWS) for r in REPORTS]])
def test_reports_on_many_events_use_more_tasks(spark, large_joins, tmp_path, report, split_rows):
    folder = str(tmp_path)
    rows = [(i, "AS"[i % 3 == 0], str(i) if i % 3 else ("Fault", "Run")[i % 2], True, T0 + 4000 * i) for i in range(60)]
    measurements(spark, rows).write.parquet(f"{folder}/measurements.parquet")
    state_config(spark, [(1, "S", "discrete", None)]).write.parquet(f"{folder}/state_config.parquet")
    value_config(spark, [(10, 1, "A", "mean", None, 0), (11, 1, "A", "max", None, 1)]).write.parquet(f"{folder}/value_config.parquet")
    few, many = (batch.History(spark, folder, split_rows) for _ in range(2))
    many.event_tasks = many.point_tasks = many.tasks = 7
    found = REPORTS[report](many).rdd
    assert found.getNumPartitions() == 7
    assert sorted(map(str, found.collect())) == sorted(map(str, REPORTS[report](few).collect())) != []
