"""Value rows of the Spark plans equal a row-at-a-time walk over invented fleets."""

from __future__ import annotations

import shutil
import tempfile

import pytest
from brute_force import value_rows
from compare import diff
from generated import fleet, write_fleet
from pyspark.sql import functions as F

from eventide.plans import batch


@pytest.fixture(params=[1, 2, 3])
def fleet_dir(request):
    tables = fleet(request.param)
    folder = write_fleet(tempfile.mkdtemp(prefix="eventide-fleet-"), tables)
    yield folder, tables
    shutil.rmtree(folder)


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("close", ["all", "first"])
def test_value_rows_equal_row_walk(spark, fleet_dir, close):
    folder, tables = fleet_dir
    job = batch.event_value_results if close == "all" else batch.event_values_first_slot
    problem = diff(_rows(job(spark, folder)), value_rows(tables, close))
    assert not problem, problem


def test_backfill_equals_full_rows_of_the_window(spark, fleet_dir):
    folder, _ = fleet_dir
    lo, hi = 1_772_323_200_000 + 20_000, 1_772_323_200_000 + 45_000
    full = batch.event_value_results(spark, folder).where(F.col("last_updated").between(lo, hi - 1))
    part = batch.backfill_values_for_day(spark, folder, day=(lo, hi))
    problem = diff(_rows(part), _rows(full))
    assert not problem, problem
    assert part.count() > 0


@pytest.mark.parametrize("split_rows", [3, 17, 60])
@pytest.mark.parametrize("close", ["all", "first"])
def test_time_buckets_give_the_same_rows(spark, fleet_dir, split_rows, close):
    """Tiny bucket targets split every config into many time buckets."""
    folder, tables = fleet_dir
    rows = batch.History(spark, folder, split_rows=split_rows).value_rows(close=close)
    problem = diff(_rows(rows), value_rows(tables, close))
    assert not problem, problem


@pytest.mark.parametrize("split_rows", [2, 9])
def test_time_buckets_keep_events_and_signals(spark, fleet_dir, split_rows):
    """Events and per-tag step segments are the same with hot keys split into buckets."""
    folder, _ = fleet_dir
    whole, split = batch.History(spark, folder), batch.History(spark, folder, split_rows=split_rows)
    assert split.tag_widths is not None and split.group_widths is not None
    assert not diff(_rows(split.events), _rows(whole.events))
    from eventide.operators import signals

    for h_a, h_b in [(whole, split)]:
        a = signals.hourly_time_weighted_mean(h_a.signal, 1_772_323_200_000, 1_772_323_300_000, h_a.tag_widths)
        b = signals.hourly_time_weighted_mean(h_b.signal, 1_772_323_200_000, 1_772_323_300_000, h_b.tag_widths)
        assert not diff(_rows(a), _rows(b))
        assert not diff(_rows(signals.sample_durations(h_a.signal)), _rows(signals.sample_durations(h_b.signal, h_b.tag_widths)))


@pytest.mark.parametrize("split_rows", [2, 9])
@pytest.mark.parametrize("job", ["value_at_event_start", "value_mean_by_state"])
def test_time_buckets_keep_as_of_lookups(spark, fleet_dir, split_rows, job):
    folder, _ = fleet_dir
    whole = getattr(batch, job)(spark, folder)
    split = getattr(batch, job)(spark, folder, split_rows=split_rows)
    assert batch.History(spark, folder, split_rows).config_widths is not None
    problem = diff(_rows(split), _rows(whole))
    assert not problem, problem


def test_time_buckets_keep_data_gaps(spark, fleet_dir):
    folder, _ = fleet_dir
    from eventide.operators import quality
    from eventide.sources.tables import Tables

    t = Tables(spark, folder)
    whole = quality.data_gaps(t.measurements, t.state_config, t.value_config, 0, 2**62, gap_ms=500)
    split = batch.History(spark, folder, split_rows=4)
    got = quality.data_gaps(t.measurements, t.state_config, t.value_config, 0, 2**62, gap_ms=500, widths=split.tag_widths)
    assert whole.count() > 0
    assert not diff(_rows(got), _rows(whole))


@pytest.mark.parametrize("window_ms", [3_000, 7_000, 20_000])
def test_time_buckets_keep_trailing_means(spark, fleet_dir, window_ms):
    from eventide.operators import signals

    folder, _ = fleet_dir
    split = batch.History(spark, folder, split_rows=3)
    whole = signals.trailing_mean(split.signal, window_ms)
    got = signals.trailing_mean(split.signal, window_ms, split.tag_widths)
    problem = diff(_rows(got), _rows(whole))
    assert not problem, problem


def test_threshold_value_rows_equal_row_walk(spark, fleet_dir):
    folder, tables = fleet_dir
    got = _rows(batch.threshold_event_value_results(spark, folder))
    want = value_rows(tables, "all", method="thresholds")
    assert want
    problem = diff(got, want)
    assert not problem, problem
