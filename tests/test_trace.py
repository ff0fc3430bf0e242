"""The end-to-end trace: events and value rows of one small machine."""

from conftest import TRACE, TRACE_STATES, TRACE_VALUES, measurements, state_config, value_config

from eventide.operators import config, events, readings, values


def _inputs(spark):
    usable = readings.usable_readings(measurements(spark, TRACE))
    groups = config.discrete_groups(state_config(spark, TRACE_STATES))
    vcs = config.valid_value_configs(value_config(spark, TRACE_VALUES), groups)
    return usable, groups, vcs


def test_events(spark):
    usable, groups, _ = _inputs(spark)
    got = sorted(tuple(r) for r in events.detect_events(usable, groups).collect())
    assert got == [(1, "Idle", 3000, 7000), (1, "Running", 7000, 9000), (1, "Running", 9000, None)]


def test_changelog_has_three_opens_two_closes(spark):
    usable, groups, _ = _inputs(spark)
    rows = events.event_changelog(usable, groups).collect()
    assert sorted(r.change for r in rows) == ["close", "close", "open", "open", "open"]


ALL = [
    (10, "Unknown", 10.0, 2000, 1, False),
    (10, "Unknown", 15.0, 3000, 2, True),
    (10, "1_3000", 20.0, 4000, 1, False),
    (10, "1_3000", 35.0, 7000, 2, True),
    (10, "1_7000", 40.0, 9000, 1, True),
    (10, "1_9000", 40.0, 10000, 1, False),
    (11, "1_3000", 100.0, 5500, 1, False),
    (11, "1_3000", 142.85714285714286, 7000, 2, True),
    (11, "1_7000", 200.0, 9000, 1, True),
    (11, "1_9000", 200.0, 9500, 1, False),
]


def _values(spark, close):
    usable, groups, vcs = _inputs(spark)
    bounds = events.state_readings(usable, groups)
    rows = values.event_value_results(usable, bounds, vcs, close=close).collect()
    return sorted((r.value_config_id, r.events_id, r.value_result, r.last_updated, r.value_count, r.is_final) for r in rows)


def test_values_all_slots_close(spark):
    assert _values(spark, "all") == sorted(ALL)


def test_values_first_slot_only(spark):
    expected = [r for r in ALL if r[0] == 10] + [
        (11, "1_3000", 100.0, 5500, 1, False),
        (11, "1_9000", 166.66666666666666, 9500, 2, False),
    ]
    assert _values(spark, "first") == sorted(expected)
