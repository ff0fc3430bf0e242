"""Sensor behaviour around faults, correlations and repaired readings, on small invented inputs and by brute force."""

from __future__ import annotations

import time

import numpy as np
import pandas as pd
import pytest
from conftest import measurements, state_config, value_config
from pyspark.sql import functions as F

from eventide.operators import quality, signals
from eventide.plans import batch
from eventide.plans.sinks import append_missing

MINUTE = 60_000


def _events(spark, rows):
    return spark.createDataFrame(rows, "state_config_id long, event_name string, ts_start long, ts_end long")


def test_mean_before_faults_counts_shared_minutes_once(spark):
    # Running from 0, faults at 30 and 36 minutes with a run of two minutes between them, then running again.
    events = _events(spark, [
        (1, "Running", 0, 30 * MINUTE), (1, "Fault", 30 * MINUTE, 34 * MINUTE), (1, "Running", 34 * MINUTE, 36 * MINUTE),
        (1, "Fault", 36 * MINUTE, 40 * MINUTE), (1, "Running", 40 * MINUTE, None), (2, "Running", 0, None),
    ])
    configs = spark.createDataFrame(
        [(10, 1, "A", "mean", 0), (11, 1, "B", "mean", 1), (20, 2, "A", "mean", 0)],
        "value_config_id long, group_id long, tag_uuid string, aggregation string, slot int",
    )
    signal = spark.createDataFrame([("A", 1, 10 * MINUTE, 1.0), ("A", 2, 25 * MINUTE, 5.0)], "id string, seq long, t long, x double")
    got = {r["value_config_id"]: tuple(r)[1:] for r in signals.shift_before_faults(signal, events, configs, 0, 60 * MINUTE).collect()}
    before, normal = 12 * MINUTE, 30 * MINUTE
    assert got == {
        10: (1, 2, before, (5 * 1.0 + 7 * 5.0) / 12, normal, (10 * 1.0 + 20 * 5.0) / 30),
        11: (1, 2, 0, None, 0, None),
    }


def test_time_around_faults_adds_up_to_time_by_state(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    got = batch.sensor_shift_before_faults(spark, path).toPandas().set_index("value_config_id")
    by_state = batch.value_mean_by_state(spark, path).toPandas()
    expected = by_state[by_state.event_name != "Fault"].groupby("value_config_id").covered_ms.sum()
    assert len(got) and (got.before_ms > 0).any()
    total = got.before_ms + got.normal_ms
    assert total.to_dict() == expected.reindex(got.index, fill_value=0).to_dict()


def test_rank_correlations_equal_brute_force(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    got = {tuple(r)[:3]: tuple(r)[3:] for r in batch.value_tag_correlations(spark, path).collect()}
    minutes = batch.resampled_values_per_minute(spark, path).toPandas().pivot(index="minute", columns="id", values="value")
    pairs = signals.tag_pairs(spark.read.parquet(f"{path}/value_config.parquet")).collect()
    expected = {}
    for group, a, b in pairs:
        if a in minutes and b in minutes and len(both := minutes[[a, b]].dropna()):
            expected[group, a, b] = (len(both), both[a].rank().corr(both[b].rank()) if (both.nunique() > 1).all() else None)
    assert got.keys() == expected.keys() and got
    for key, (count, correlation) in expected.items():
        assert got[key] == (count, pytest.approx(correlation, abs=1e-9) if correlation is not None else None)


def test_rank_correlation_of_equal_values_is_null(spark):
    rows = [(tag, m, float(x)) for tag, values in {"A": [1, 2, 2, 9], "B": [4, 5, 5, 6], "C": [7, 7, 7, 7]}.items() for m, x in enumerate(values)]
    minutes = spark.createDataFrame(pd.DataFrame(rows, columns=["id", "minute", "value"]))
    config = value_config(spark, [(i, 1, tag, "mean", None, i) for i, tag in enumerate(["A", "B", "C", "A", None])])
    got = {(r["tag_a"], r["tag_b"]): r["correlation"] for r in signals.rank_correlations(minutes, signals.tag_pairs(config)).collect()}
    assert np.isclose(got.pop(("A", "B")), 1.0) and got == {("A", "C"): None, ("B", "C"): None}


def test_rank_correlations_need_each_held_value_only_once(spark):
    # A is known before the first minute, B from the fourth on; C changes in the same minutes as A; readings come twice or have no tag; D stays.
    rows = [("A", 1, -5 * MINUTE, 3.0), ("A", 2, 6 * MINUTE, 1.0), ("A", 3, 6 * MINUTE + 9, 2.0), ("A", 4, 20 * MINUTE - 1, 3.0)]
    rows += [("B", 5, 3 * MINUTE + 1, 7.0), ("B", 6, 11 * MINUTE, 5.0), ("B", 7, 15 * MINUTE, 5.0), ("B", 7, 15 * MINUTE, 5.0)]
    rows += [("C", 8, 0, 1.0), ("C", 9, 7 * MINUTE, -2.0), ("C", 10, 20 * MINUTE, 0.0), ("C", 11, 40 * MINUTE, 9.0), (None, 12, 0, 1.0), ("D", 13, 0, 4.0), ("D", 14, 9 * MINUTE, 4.0)]
    signal = spark.createDataFrame(rows, "id string, seq long, t long, x double")
    minutes = signals.resample(signal, 0, 30)
    changes = signals.value_changes(minutes, 0)
    assert changes.where("id IS NOT NULL").count() == 12 and minutes.where("id IS NOT NULL").count() == 30 + 26 + 30 + 30
    pairs = signals.tag_pairs(value_config(spark, [(i, 1, tag, "mean", None, i) for i, tag in enumerate(["A", "B", "C", "D", None])]))
    every = {tuple(r)[:3]: tuple(r)[3:] for r in signals.rank_correlations(minutes, pairs).collect()}
    once = {tuple(r)[:3]: tuple(r)[3:] for r in signals.rank_correlations(changes, pairs, held_to=30 * MINUTE).collect()}
    constant = {(1, "A", "D"): (30, None), (1, "B", "D"): (26, None), (1, "C", "D"): (30, None)}
    assert {key: once.pop(key) for key in constant} == {key: every[key] for key in constant} == constant
    assert {key: count for key, (count, _) in once.items()} == {(1, "A", "B"): 26, (1, "A", "C"): 30, (1, "B", "C"): 26}
    wide = minutes.where("id IS NOT NULL").toPandas().pivot(index="minute", columns="id", values="value")
    for key, (count, correlation) in once.items():
        both = wide[list(key[1:])].dropna().rank()
        assert every[key] == (count, pytest.approx(correlation, abs=1e-12))
        assert correlation == pytest.approx(both[key[1]].corr(both[key[2]]), abs=1e-12)


def test_correlations_send_no_more_rows_than_there_are_readings(spark, data_dir, monkeypatch):
    sent = []
    correlate = signals.rank_correlations
    monkeypatch.setattr(signals, "rank_correlations", lambda rows, *args, **kwargs: sent.append(rows) or correlate(rows, *args, **kwargs))
    path = f"{data_dir}/sf0.001"
    batch.value_tag_correlations(spark, path)
    assert 0 < sent[0].count() <= batch.History(spark, path).signal.count()


def test_readings_are_repaired_only_if_one_meaning_is_left(spark, tmp_path):
    rows = [
        (1, "Tag", "1", True, 1772323200),
        (1, "Tag", "1", True, 1772323200),  # delivered twice
        (2, " tAG\t", "2", None, 1772323200123),
        (3, "Tag", "3", False, "2026-03-01T00:00:00.1239Z"),
        (4, "TWIN", "4", True, 1772323200000),  # two tags differ only in case
        (5, "twin", "5", True, "2026-03-01T00:00:00Z"),
        (6, "Tag", "6", True, 1772323200000),  # nothing to repair
        (7, "Tag", "7", True, "2026-13-01T00:00:00Z"),
        (8, "tag", "8", True, None),
        (9, None, "9", True, 1772323200),
        (10, "other", "10", True, 1772323200),
        (11, "tag", "11", True, "17723x"),
    ]
    states = state_config(spark, [(1, "Tag", "discrete", None), (2, "twin", "discrete", None)])
    values = value_config(spark, [(1, 1, "Twin", "mean", None, 0)])
    found = quality.recover_readings(measurements(spark, rows), states, values)
    got = {r["seq"]: (r["id"], r["t"], r["time_repaired"], r["tag_repaired"]) for r in found.collect()}
    start = 1772323200000
    assert got == {
        1: ("Tag", start, True, False), 2: ("Tag", start + 123, False, True),
        3: ("Tag", start + 123, True, False), 5: ("twin", start, True, False),
    }
    for _ in range(2):
        append_missing(spark, found, str(tmp_path / "readings"))
        assert spark.read.parquet(str(tmp_path / "readings")).count() == len(got)


def test_dense_hours_and_machines_take_time_in_proportion(spark):
    rows = 100_000
    every = spark.range(rows).select("id", F.lit(1).alias("machine"))
    signal = every.select(F.lit("A").alias("id"), F.col("id").alias("seq"), (F.col("id") * 36).alias("t"), F.lit(2.0).alias("x"))
    name = F.when(F.col("id") % 50 == 49, "Fault").otherwise("Running").alias("event_name")
    events = every.select(F.col("machine").alias("state_config_id"), (F.col("id") * 1000).alias("ts_start"), name)
    begun = time.monotonic()
    means = signals.trailing_mean(signal).agg(F.count("tw_mean_1h"), F.sum("tw_mean_1h")).first()
    phases = signals.phases_around_faults(events, 0, 10**9, 10_000).groupBy("event_name").count().collect()
    # Adding up each frame anew takes minutes for as many rows.
    assert time.monotonic() - begun < 60
    assert means[0] == rows - 1 and means[1] == pytest.approx(2.0 * (rows - 1))
    assert {r["event_name"]: r["count"] for r in phases} == {"Fault": 2000, "before": 20_000, "normal": 78_000}


def test_trailing_mean_forgets_a_huge_value_that_has_left_the_hour(spark):
    hour = 60 * MINUTE
    rows = [("A", i, i * 7 * MINUTE + 1, 1e30 if i == 3 else float(i % 5)) for i in range(40)]
    rows += [("A", 40, 400 * MINUTE, 3.0), ("A", 41, 400 * MINUTE, 4.0), ("A", 42, 460 * MINUTE, 5.0), ("B", 43, hour, 1.0)]
    signal = spark.createDataFrame(rows, "id string, seq long, t long, x double")
    got = {r["seq"]: (r["covered_ms"], r["tw_mean_1h"]) for r in signals.trailing_mean(signal).collect()}
    a = rows[:-1]
    for _, seq, t, _ in a:
        spans = [(max(u, t - hour), min(v, t), x) for (_, _, u, x), (_, _, v, _) in zip(a, a[1:], strict=False)]
        spans = [(v - u, x) for u, v, x in spans if v > u]
        covered = sum(size for size, _ in spans)
        assert got[seq] == (covered, pytest.approx(sum(size * x for size, x in spans) / covered, rel=1e-12) if covered else None)
    assert got[43] == (0, None)
