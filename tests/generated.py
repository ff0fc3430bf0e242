"""Small invented fleets with the dirt real data has, written as Parquet tables.

Everything here is made up for the tests: tag names, labels and values.
"""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq

LABELS = ["Idle", "Running", "Stopped", "Fault", "running ", "Running"]
BAD_VALUES = ["NaN", "", "n/a", "-inf", "Infinity", "1,5", "12.3.4", " 42 ", "ERR", "1e309", "0x1F", None]
BAD_TIMES = ["", "0x", "-1", "null", "17723x", "1.77e12", None, "2026-03-01T00:00:00Z"]


def fleet(seed: int, readings: int = 400, span_ms: int = 60_000):
    """Config and readings of three machines; returns a dict of column lists per table."""
    rnd = random.Random(seed)
    state_config = {
        "id": [1, 2, 3, 4],
        "tag_uuid": ["S1", "S2", "S3", "S4"],
        "method": ["discrete", "discrete", "thresholds", "Discrete"],
        "config": [None, None, '{"bounds":[10,20],"labels":["Low","Mid","High"]}', None],
    }
    value_config = {
        "id": [10, 11, 12, 20, 21, 22, 30, 40, 50],
        "state_config_id": [1, 1, 1, 2, 2, 2, 3, 4, 9],
        "tag_uuid": ["A", "B", "C", "A", "D", "S1", "E", "F", "G"],
        "aggregation": ["mean", "min", "max", "mean", "median", "mean", "mean", "mean", "mean"],
        "config": [None] * 9,
        "slot": [0, 1, 1, 0, 2, 3, 0, 0, 0],
    }
    tags = ["S1", "S2", "S3", "A", "B", "C", "D", "E", "X", "a ", "S4", "F"]
    base = 1_772_323_200_000
    rows = []
    seq = 0
    for _ in range(readings):
        seq += rnd.randint(1, 3)
        tag = rnd.choice(tags)
        t = base + rnd.randint(0, span_ms // 100) * 100
        if tag.startswith("S") and tag != "S3":
            v = rnd.choice(LABELS + [None] if rnd.random() < 0.05 else LABELS)
        else:
            v = f"{rnd.uniform(0, 30):.2f}" if rnd.random() > 0.1 else rnd.choice(BAD_VALUES)
        q = rnd.choice([True] * 8 + [False, None])
        t_text = str(t) if rnd.random() > 0.05 else rnd.choice(BAD_TIMES)
        rows.append([seq, "shard-0", tag, v, q, t_text])
        if rnd.random() < 0.05:  # a resend: same reading, new seq
            seq += 1
            rows.append([seq, "shard-0", tag, v, q, t_text])
    copies = [list(r) for r in rnd.sample(rows, k=len(rows) // 20)]  # replayed records, same seq
    rows += copies
    arrival0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    measurements = {
        "seq": [r[0] for r in rows],
        "shard": [r[1] for r in rows],
        "id": [r[2] for r in rows],
        "v": [r[3] for r in rows],
        "q": [r[4] for r in rows],
        "t": [r[5] for r in rows],
        "arrival": [arrival0 + dt.timedelta(milliseconds=r[0] * 37) for r in rows],
    }
    return {"state_config": state_config, "value_config": value_config, "measurements": measurements}


SCHEMAS = {
    "state_config": pa.schema([("id", pa.int64()), ("tag_uuid", pa.string()), ("method", pa.string()), ("config", pa.string())]),
    "value_config": pa.schema(
        [("id", pa.int64()), ("state_config_id", pa.int64()), ("tag_uuid", pa.string()), ("aggregation", pa.string()),
         ("config", pa.string()), ("slot", pa.int32())]
    ),
    "measurements": pa.schema(
        [("seq", pa.int64()), ("shard", pa.string()), ("id", pa.string()), ("v", pa.string()), ("q", pa.bool_()),
         ("t", pa.string()), ("arrival", pa.timestamp("us", tz="UTC"))]
    ),
}


def write_fleet(folder: str, tables: dict) -> str:
    os.makedirs(folder, exist_ok=True)
    for name, cols in tables.items():
        pq.write_table(pa.table(cols, schema=SCHEMAS[name]), os.path.join(folder, f"{name}.parquet"))
    return folder
