"""Properties of the results: order- and partition-independence, tiling, bounds."""

from __future__ import annotations

import random
import shutil
import tempfile

import pytest
from compare import diff
from generated import fleet, write_fleet
from pyspark.sql import functions as F

from eventide.plans import batch


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(params=[4, 5])
def shuffled_pair(request):
    """The same invented fleet written twice, the second time with its readings in another order."""
    tables = fleet(request.param, readings=300)
    rnd = random.Random(request.param)
    order = list(range(len(tables["measurements"]["seq"])))
    rnd.shuffle(order)
    shuffled = {k: dict(v) for k, v in tables.items()}
    shuffled["measurements"] = {k: [v[i] for i in order] for k, v in tables["measurements"].items()}
    a = write_fleet(tempfile.mkdtemp(prefix="eventide-prop-"), tables)
    b = write_fleet(tempfile.mkdtemp(prefix="eventide-prop-"), shuffled)
    yield a, b
    shutil.rmtree(a)
    shutil.rmtree(b)


def test_input_order_and_partitioning_do_not_matter(spark, shuffled_pair):
    a, b = shuffled_pair
    first = _rows(batch.event_value_results(spark, a))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = _rows(batch.event_value_results(spark, b))
        events_b = _rows(batch.detect_events(spark, b))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert not diff(first, second)
    assert not diff(_rows(batch.detect_events(spark, a)), events_b)


def test_events_tile_time_with_one_open_event(spark, shuffled_pair):
    a, _ = shuffled_pair
    events = sorted(_rows(batch.detect_events(spark, a)), key=lambda r: (r[0], r[2]))
    by_group = {}
    for g, _, start, end in events:
        by_group.setdefault(g, []).append((start, end))
    for spans in by_group.values():
        assert sum(1 for _, end in spans if end is None) == 1
        assert spans[-1][1] is None
        for (s0, e0), (s1, _) in zip(spans, spans[1:]):
            assert e0 == s1 and s0 < e0


def test_min_mean_max_bounds(spark, shuffled_pair):
    a, _ = shuffled_pair
    rows = batch.event_min_max(spark, a).where(F.col("mean_value").isNotNull()).collect()
    assert rows
    for r in rows:
        assert r.min_value - 1e-9 <= r.mean_value <= r.max_value + 1e-9
