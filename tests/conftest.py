"""Shared fixtures: one local Spark session and builders for small input tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from eventide.session import local_session
from eventide.sources.tables import (
    EVENT_STORE_SCHEMA,
    MEASUREMENTS_SCHEMA,
    PAYLOADS_SCHEMA,
    STATE_CONFIG_SCHEMA,
    VALUE_CONFIG_SCHEMA,
)


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=4, shuffle_partitions=4, app="eventide-tests")


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


ARRIVAL = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def measurements(spark, rows):
    """Landed readings from ``(seq, id, v, q, t)`` tuples (t as text or int)."""
    full = [
        (seq, "shard-0", id_, v, q, None if t is None else str(t), ARRIVAL + dt.timedelta(seconds=seq))
        for seq, id_, v, q, t in rows
    ]
    return spark.createDataFrame(full, MEASUREMENTS_SCHEMA)


def payloads(spark, rows):
    """Raw records from ``(seq, data)`` tuples."""
    full = [(seq, "shard-0", "gw-001", ARRIVAL + dt.timedelta(seconds=seq), data) for seq, data in rows]
    return spark.createDataFrame(full, PAYLOADS_SCHEMA)


def state_config(spark, rows):
    return spark.createDataFrame(rows, STATE_CONFIG_SCHEMA)


def value_config(spark, rows):
    return spark.createDataFrame(rows, VALUE_CONFIG_SCHEMA)


def event_store(spark, rows):
    return spark.createDataFrame(rows, EVENT_STORE_SCHEMA)


# The F3 trace: group 1 has state tag S, value tag A (config 10, slot 0) and
# value tag B (config 11, slot 1); X is not configured.
TRACE = [
    (1, "A", "10", True, 1000),
    (2, "A", "20", True, 2000),
    (3, "S", "Idle", True, 3000),
    (4, "B", "100", True, 3500),
    (5, "A", "40", True, 4000),
    (6, "A", "999", False, 4500),
    (7, "X", "5", True, 5000),
    (8, "B", "200", True, 5500),
    (9, "S", "Running", True, 7000),
    (10, "S", "Running", True, 9000),
    (11, "B", "300", True, 9500),
    (12, "A", "60", True, 10000),
]
TRACE_STATES = [(1, "S", "discrete", None)]
TRACE_VALUES = [(10, 1, "A", "mean", None, 0), (11, 1, "B", "mean", None, 1)]
