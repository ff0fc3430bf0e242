"""Approximate queries stay within the error each one allows, against exact DuckDB figures."""

from __future__ import annotations

import math
import os

import pytest
from compare import duck

from eventide.plans import batch
from eventide.plans.reference_sql import _NUMBER

PERIOD = "t_ms >= 1772323200000 AND t_ms < 1773187200000"


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_distinct_tags_per_hour_within_five_percent(spark, sf):
    got = {r.hour.replace(tzinfo=None): r.tags for r in batch.approx_distinct_tags_per_hour(spark, sf).collect()}
    exact = duck(sf).execute(
        f"""SELECT make_timestamp((t_ms - t_ms % 3600000) * 1000) AS h, count(DISTINCT id)
            FROM (SELECT id, TRY_CAST(t AS BIGINT) AS t_ms FROM measurements WHERE q AND regexp_full_match(t, '[0-9]+'))
            WHERE {PERIOD} GROUP BY h"""
    ).fetchall()
    assert len(got) == len(exact)
    for hour, n in exact:
        assert abs(got[hour] - n) <= 0.05 * n


def test_value_quantiles_within_rank_tolerance(spark, sf):
    rows = batch.approx_value_quantiles(spark, sf).collect()
    con = duck(sf)
    values = con.execute(
        f"""WITH u AS (SELECT min(seq) AS seq, id, v, TRY_CAST(t AS BIGINT) AS t_ms FROM measurements
                       WHERE q AND regexp_full_match(t, '[0-9]+') GROUP BY id, t, v)
            SELECT u.id, CAST(make_timestamp(t_ms * 1000) AS DATE), list(TRY_CAST(trim(v) AS DOUBLE) ORDER BY TRY_CAST(trim(v) AS DOUBLE))
            FROM u WHERE u.id IN (SELECT tag_uuid FROM value_config) AND {PERIOD}
              AND regexp_full_match(trim(v), '{_NUMBER}') AND isfinite(TRY_CAST(trim(v) AS DOUBLE))
            GROUP BY ALL"""
    ).fetchall()
    exact = {(i, d): xs for i, d, xs in values}
    assert len(rows) == len(exact)
    for r in rows:
        xs = exact[(r.id, r.day)]
        n = len(xs)
        assert r.readings == n
        for q, got in ((50, r.p50), (90, r.p90), (99, r.p99)):
            target = math.ceil(q / 100 * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_heavy_hitters_thresholds(spark, sf):
    got = {r.id: r.share for r in batch.heavy_hitter_tags(spark, sf).collect()}
    exact = duck(sf).execute(
        "SELECT id, count(*) / (SELECT count(*) FROM measurements) FROM measurements GROUP BY id"
    ).fetchall()
    for tag, share in exact:
        if share >= 0.011:
            assert abs(got[tag] - share) <= 0.001
        if share < 0.009:
            assert tag not in got


def test_reading_sample_size_and_uniqueness(spark, sf):
    sample = batch.reading_sample(spark, sf)
    n = duck(sf).execute("SELECT count(DISTINCT seq) FROM measurements").fetchall()[0][0]
    k = sample.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)
    assert sample.select("seq").distinct().count() == k


def test_event_duration_percentiles_within_rank_tolerance(spark, sf):
    events = batch.detect_events(spark, sf)
    finished = events.where("ts_end IS NOT NULL AND ts_start >= 1772323200000 AND ts_start < 1773187200000")
    durations = {}
    for r in finished.collect():
        durations.setdefault(r.event_name, []).append(r.ts_end - r.ts_start)
    for r in batch.approx_event_duration_percentiles(spark, sf).collect():
        xs = sorted(durations[r.event_name])
        n = len(xs)
        assert r.events == n
        for q, got in ((50, r.p50_ms), (95, r.p95_ms)):
            target = math.ceil(q / 100 * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_stationary_shares_are_a_fixed_point(spark, sf):
    rows = batch.state_stationary_distribution(spark, sf).collect()
    counts = batch.state_transition_counts(spark, sf).collect()
    by_group = {}
    for r in rows:
        by_group.setdefault(r.state_config_id, {})[r.event_name] = r.share
    for group, shares in by_group.items():
        assert abs(sum(shares.values()) - 1) < 1e-9
        out = {}
        for c in counts:
            if c.state_config_id == group:
                out.setdefault(c.from_name, {}).setdefault(c.to_name, 0)
                out[c.from_name][c.to_name] += c.transitions
        nxt = {name: 0.0 for name in shares}
        for a, pa in shares.items():
            targets = out.get(a, {a: 1})
            total = sum(targets.values())
            for b, c in targets.items():
                nxt[b] += pa * c / total
        assert all(abs(nxt[n] - shares[n]) < 1e-6 for n in shares)
