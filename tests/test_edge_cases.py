"""Edge cases of the event and value semantics on tiny hand-made inputs."""

from __future__ import annotations

from conftest import measurements, state_config, value_config

from eventide.operators import config, events, readings, values

STATES = [(1, "S", "discrete", None)]
VALUES = [(10, 1, "A", "mean", None, 0)]


def _setup(spark, rows, states=STATES, vals=VALUES):
    usable = readings.usable_readings(measurements(spark, rows))
    groups = config.discrete_groups(state_config(spark, states))
    vcs = config.valid_value_configs(value_config(spark, vals), groups)
    return usable, groups, vcs


def _values(spark, rows, vals=VALUES, states=STATES):
    usable, groups, vcs = _setup(spark, rows, states, vals)
    out = values.event_value_results(usable, events.state_readings(usable, groups), vcs)
    return sorted(tuple(r)[:6] for r in out.collect())


def test_empty_input_keeps_schemas(spark):
    usable, groups, vcs = _setup(spark, [])
    assert events.detect_events(usable, groups).count() == 0
    out = values.event_value_results(usable, events.state_readings(usable, groups), vcs)
    assert out.columns == values.VALUES_COLUMNS and out.count() == 0


def test_zero_duration_gives_null_mean(spark):
    assert _values(spark, [(1, "A", "1", True, 5), (2, "A", "2", True, 5)]) == [(10, "Unknown", None, 5, 1, False)]


def test_two_states_at_one_instant_keep_the_later(spark):
    usable, groups, _ = _setup(spark, [(1, "S", "Idle", True, 5), (2, "S", "Held", True, 5)])
    assert [tuple(r) for r in events.detect_events(usable, groups).collect()] == [(1, "Held", 5, None)]


def test_bad_value_is_skipped_and_the_earlier_one_holds(spark):
    rows = [(1, "A", "1", True, 0), (2, "A", "x", True, 5), (3, "A", "3", True, 10)]
    assert _values(spark, rows) == [(10, "Unknown", 1.0, 10, 1, False)]


def test_null_label_is_no_event(spark):
    usable, groups, _ = _setup(spark, [(1, "S", None, True, 5)])
    assert events.detect_events(usable, groups).count() == 0


def test_shared_tag_gives_independent_results(spark):
    states = STATES + [(2, "S2", "discrete", None)]
    vals = VALUES + [(20, 2, "A", "mean", None, 0)]
    rows = [(1, "A", "1", True, 0), (2, "A", "3", True, 10), (3, "S2", "Run", True, 15), (4, "A", "5", True, 20)]
    got = _values(spark, rows, vals, states)
    assert (10, "Unknown", 1.0, 10, 1, False) in got and (20, "Unknown", 1.0, 10, 1, False) in got
    assert (20, "Unknown", 5.0 / 3.0, 15, 2, True) in got and (10, "Unknown", 2.0, 20, 2, False) in got


def test_unknown_method_and_aggregation_yield_nothing(spark):
    rows = [(1, "S", "Idle", True, 1), (2, "A", "1", True, 2), (3, "A", "2", True, 3)]
    assert _values(spark, rows, [(10, 1, "A", "median", None, 0)]) == []
    assert _values(spark, rows, VALUES, [(1, "S", "Discrete", None)]) == []


def test_min_and_max_include_the_carried_value(spark):
    rows = [(1, "A", "10", True, 1000), (2, "A", "20", True, 2000), (3, "S", "Idle", True, 3000),
            (4, "A", "40", True, 4000), (5, "A", "30", True, 5000), (6, "S", "Run", True, 7000)]
    mins = _values(spark, rows, [(10, 1, "A", "min", None, 0)])
    maxs = _values(spark, rows, [(10, 1, "A", "max", None, 0)])
    assert (10, "1_3000", 20.0, 7000, 3, True) in mins
    assert (10, "1_3000", 40.0, 7000, 3, True) in maxs


def test_threshold_bands(spark):
    states = [(1, "S", "thresholds", '{"bounds":[50],"labels":["Low","High"]}')]
    usable = readings.usable_readings(
        measurements(spark, [(1, "S", "10", True, 1), (2, "S", "20", True, 2), (3, "S", "50", True, 3), (4, "S", "5", True, 4)])
    )
    got = sorted(tuple(r) for r in events.threshold_events(usable, config.threshold_groups(state_config(spark, states))).collect())
    assert got == [(1, "High", 3, 4), (1, "Low", 1, 3), (1, "Low", 4, None)]


def test_invalid_threshold_configs_are_rejected(spark):
    bad = [
        (1, "S", "thresholds", '{"bounds":[50],"labels":["Low"]}'),
        (2, "S", "thresholds", '{"bounds":[50, 40],"labels":["a","b","c"]}'),
        (3, "S", "thresholds", '{"bounds":[50'),
        (4, "S", "thresholds", '{"bounds":["5"],"labels":["a","b"]}'),
        (5, "S", "thresholds", '{"bounds":[],"labels":["only"]}'),
    ]
    got = [r.group_id for r in config.threshold_groups(state_config(spark, bad)).collect()]
    assert got == [5]


def test_reanchor_moves_the_last_value(spark):
    usable, _, vcs = _setup(spark, [(1, "A", "2.7", True, 1000), (2, "A", "522", True, 2000)])
    assert [tuple(r) for r in values.reanchor(usable, vcs, 2001).collect()] == [(10, 522.0, 2000, 2001)]
    assert [tuple(r) for r in values.reanchor(usable, vcs, 1500).collect()] == [(10, None, 1000, None)]


def test_golden_time_weighted_mean(spark):
    rows = [(1, "A", "2.7", True, 1659085513316), (2, "A", "909", True, 1659085516405),
            (3, "A", "792", True, 1659085517436), (4, "A", "522", True, 1659085518466)]
    last = _values(spark, rows)[-1]
    assert last[2] == 341.9959805825243 and last[4] == 3


def test_combined_rows_route_back_and_set_bad_rows_aside(spark):
    from pyspark.sql import functions as F

    from eventide.operators import outputs

    rows = [(1, "A", "10", True, 1000), (2, "A", "20", True, 2000), (3, "S", "Idle", True, 3000), (4, "S", "Off", True, 3000)]
    usable, groups, vcs = _setup(spark, rows)
    changelog = events.event_changelog(usable, groups)
    vrows = values.event_value_results(usable, events.state_readings(usable, groups), vcs, detail=True)
    combined = outputs.combined_rows(changelog, vrows)
    kept, rejected = outputs.split_rejects(combined)
    assert rejected.isEmpty()
    assert [tuple(r) for r in outputs.route_events(kept).collect()] == [(1, "Off", 3000, None)]
    assert diff_rows(outputs.route_values(kept), vrows.select(*values.VALUES_COLUMNS))
    for column, reason in (("category", "category"), ("state_config_id", "machine"), ("ts_start", "start")):
        kept, rejected = outputs.split_rejects(combined.withColumn(column, F.lit(None)))
        assert kept.isEmpty() and {r["reason"] for r in rejected.collect()} == {reason}


def diff_rows(one, other):
    """Whether two tables hold the same rows."""
    return sorted(map(tuple, one.collect())) == sorted(map(tuple, other.collect()))
