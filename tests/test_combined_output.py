"""The combined live output, the step from history to live, and repairs, against row-at-a-time versions."""

from __future__ import annotations

import json
import os
import random

import brute_force
from compare import diff
from conftest import event_store, measurements, payloads, state_config, value_config

from eventide.operators import config, events, outputs, readings
from eventide.plans import batch
from eventide.streaming.combined import CombinedJob
from eventide.streaming.live import LiveJobSettings, run_job

BANDS = '{"bounds": [10, 20], "labels": ["Low", "Mid", "High"]}'
STATES = [(1, "S", "discrete", None), (2, "N", "thresholds", BANDS), (3, "N", "manual", None), (4, "X", "thresholds", "{")]
VALUES = [(10, 1, "A", "mean", None, 0), (11, 1, "B", "max", None, 1), (20, 2, "A", "mean", None, 0), (21, 2, "N", "min", None, 1)]


def made_up_readings(seed: int, count: int = 260) -> list[tuple]:
    """Readings ``(seq, id, v, q, t)`` in order of arrival, some very late, resent, bad or at equal times."""
    chance = random.Random(seed)
    rows = []
    for seq in range(1, count + 1):
        tag = chance.choice("SSNNAAABBX")
        v = chance.choice(["Idle", "Run", "Run"]) if tag == "S" else str(chance.randint(0, 30))
        late = chance.choice([0, 0, 0, 5, 400, 90_000_000])  # the last reaches back to the day before
        rows.append((seq, tag, chance.choice([v] * 20 + [None]), chance.random() > 0.05, max(0, 200_000_000 + 1000 * seq - late) // 500 * 500))
    resent = [(count + i, *chance.choice(rows)[1:]) for i in range(1, 9)]
    return rows + resent


def plain_output(rows):
    """Changes and value rows by walking over all readings in order."""
    columns = dict(zip(("seq", "id", "v", "q", "t"), zip(*[(s, i, v, q, str(t)) for s, i, v, q, t in rows], strict=True), strict=True))
    tables = {
        "measurements": columns,
        "state_config": dict(zip(("id", "tag_uuid", "method", "config"), zip(*STATES[:3], strict=True), strict=True)),
        "value_config": dict(zip(("id", "state_config_id", "tag_uuid", "aggregation", "config", "slot"), zip(*VALUES, strict=True), strict=True)),
    }
    usable = brute_force.usable(columns)
    starts = {1: sorted((t, seq, v) for seq, i, v, t in usable if i == "S" and v is not None)}
    starts[2] = brute_force._threshold_starts(usable, "N", BANDS)
    out = []
    for machine, found in starts.items():
        for i, (t, seq, name) in enumerate(found):
            out.append(("event_type", "open", machine, name, t, None, None, None, None, None, seq))
            if i:
                out.append(("event_type", "close", machine, found[i - 1][2], found[i - 1][0], t, None, None, None, None, seq))
    machines = {row[0]: row[1] for row in VALUES}
    for method in ("discrete", "thresholds"):
        for key, event, result, t, count, final, seq in brute_force.value_rows(tables, method=method):
            change = "closing" if final else "running"
            out.append(("value_type", change, machines[key], None, t, None, key, event, result, count, seq))
    return out


def as_payloads(spark, rows):
    return payloads(spark, [(s, json.dumps({"id": i, "v": v, "q": q, "t": t})) for s, i, v, q, t in rows])


def test_combined_output_after_late_readings_restarts_and_replays(spark, tmp_path):
    rows = made_up_readings(1)
    cuts = [rows[:150], rows[90:]]  # the second delivers some records again
    settings = LiveJobSettings(
        source=f"{tmp_path}/stream",
        state_config=state_config(spark, STATES),
        value_config=value_config(spark, VALUES),
        sink_dir=f"{tmp_path}/tables",
        checkpoint_dir=f"{tmp_path}/checkpoint",
    )
    for part in cuts:  # each run is a restart from the checkpoint
        as_payloads(spark, part).coalesce(1).write.mode("append").parquet(f"{tmp_path}/stream")
        job = CombinedJob(spark, settings)
        run_job(job)
    expected = plain_output(rows)
    assert not diff(map(tuple, job.output.read(spark).drop("caused_at").collect()), expected)
    last = {}
    for row in sorted((r for r in expected if r[0] == "event_type"), key=lambda r: (r[5] or r[4], r[10], r[1] == "open")):
        last[row[2], row[4]] = (row[2], row[3], row[4], row[5])
    assert sorted(map(tuple, job.event_table.read(spark).collect()), key=repr) == sorted(last.values(), key=repr)
    value_rows = [(r[6], r[7], r[8], r[4], r[9], r[1] == "closing", r[10]) for r in expected if r[0] == "value_type"]
    assert not diff(map(tuple, job.tables.values.read(spark).collect()), value_rows)
    assert job.rejected.read(spark).isEmpty()


def test_output_and_rejected_rows_come_from_one_computation(spark, tmp_path, monkeypatch):
    rows = made_up_readings(2, 60)
    job = CombinedJob(spark, LiveJobSettings("", state_config(spark, STATES), value_config(spark, VALUES), f"{tmp_path}/tables", ""))
    # An invented row without a machine beside the real ones.
    lost = spark.createDataFrame([("event_type", "open", None, "Run", 5, None, None, None, None, None, 7, 5)], outputs.COMBINED_SCHEMA)
    combined = outputs.combined_rows
    monkeypatch.setattr(outputs, "combined_rows", lambda *args: combined(*args).unionByName(lost))
    sources = []
    for table in (job.output, job.rejected):
        def write(df, batch_id, store=table.write_batch):
            sources.append(df._jdf.queryExecution().optimizedPlan().collectLeaves().size())
            store(df, batch_id)

        monkeypatch.setattr(table, "write_batch", write)
    job.process(as_payloads(spark, rows), 0)
    assert sources == [1, 1]  # both read the rows that were worked out once
    assert not diff(map(tuple, job.output.read(spark).drop("caused_at").collect()), plain_output(rows))
    assert [(r["seq"], r["reason"]) for r in job.rejected.read(spark).collect()] == [(7, "machine")]


def test_repairs_mend_the_live_table_once(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    complete = batch.detect_events(spark, tables)
    repairs = batch.late_event_repair(spark, tables).collect()
    by_key = {(r["state_config_id"], r["ts_start"]): r for r in repairs}
    live_rows = []
    for row in complete.collect():
        repair = by_key.get((row["state_config_id"], row["ts_start"]))
        if repair is None:
            live_rows.append(tuple(row))
        elif repair["change"] == "update":
            live_rows.append((row["state_config_id"], repair["live_event_name"], row["ts_start"], repair["live_ts_end"]))
    assert {r["change"] for r in repairs} == {"insert", "update"}
    stored = event_store(spark, [(i, r[0], r[1], r[2], r[3]) for i, r in enumerate(live_rows)])
    mended = events.merge_events(stored, spark.createDataFrame(repairs).select("state_config_id", "event_name", "ts_start", "ts_end"))
    assert not diff(map(tuple, mended.collect()), map(tuple, complete.collect()))
    assert events.event_repairs(complete, mended).isEmpty()
