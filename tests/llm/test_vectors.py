"""Whitening and hard-negative mining against plain versions, over made-up vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from eventide.llm import hard_negatives, whitening
from eventide.llm.vectors import is_whole


def made_up_vectors(rows: int, size: int, spread: int = 40) -> np.ndarray:
    chance = np.random.default_rng(7)
    mixed = chance.normal(size=(rows, size)) @ chance.normal(size=(size, size))
    return np.floor(mixed * spread / size).astype(np.int64)


def test_whitened_vectors_equal_a_plain_eigendecomposition(spark):
    x = made_up_vectors(400, 6) + 1_000_000
    x = np.vstack([x, np.repeat(x[:1], 150, axis=0)])  # a vector with many copies
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(x)] + [(None, x[0].tolist(), None), (900, None, "clash")]
    table = spark.createDataFrame(rows, "vec_id long, x array<long>, whitened string").repartition(3)
    fit = np.vstack([x, x[:1]])
    for weighted in (True, False):
        used = fit if weighted else np.unique(fit, axis=0)
        values, axes = np.linalg.eigh(np.cov(used.T, bias=True))
        expected = (fit - used.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
        done = whitening.whiten(table, "x", components=4, weighted=weighted)
        found = {r["row"]["vec_id"]: r["found"] for r in done.rows.collect()}
        assert len(found) == len(rows) and found.pop(900) is None
        got = np.array([found[i]["whitened"] for i in [*range(len(x)), None]])
        signs = np.sign(got[1] * expected[1])
        assert np.allclose(got, expected * signs, atol=1e-9) and done.identity_error < 1e-9
        assert np.allclose(done.explained, values[::-1][:4] / values.sum()) and done.count == len(used)
        sums = used.astype(object).sum(axis=0)
        assert found[3]["deviation"] == sum((len(used) * fit[3].astype(object) - sums) ** 2)


def test_whitening_of_tables_without_spread(spark):
    schema = "x array<long>"
    equal = whitening.whiten(spark.createDataFrame([([3, 4],)] * 5, schema), "x")
    assert [r["found"]["whitened"] for r in equal.rows.collect()] == [[]] * 5
    assert whitening.whiten(spark.createDataFrame([], schema), "x").rows.isEmpty()
    flat = whitening.whiten(spark.createDataFrame([([i, 2 * i],) for i in range(9)], schema), "x")  # one line: one component
    assert len(flat.explained) == 1 and flat.identity_error < 1e-9
    far = whitening.whiten(spark.createDataFrame([([i * 10**9],) for i in range(9)], schema), "x")
    assert far.rows.where("found.deviation IS NULL").count() == 8  # all but the middle one pass a long


def test_is_whole(spark):
    rows = [([1.0, 2.0],), (None,), ([1.0, None],), ([float("nan"), 1.0],), ([float("-inf"), 1.0],), ([],)]
    table = spark.createDataFrame(rows, "v array<double>")
    assert [r[0] for r in table.select(is_whole("v")).collect()] == [True, False, False, False, False, False]


def plain_negatives(rows, positives=5, negatives=10):
    rows = {key: (label, np.array(v)) for key, v, label in rows if None not in (key, v, label)}
    found = []
    for anchor, (label, vector) in rows.items():
        if anchor % 10:
            continue
        ranked = sorted((-int(vector @ v), key) for key, (_, v) in rows.items() if key != anchor)
        for mine, positive in [r for r in ranked if rows[r[1]][0] == label][:positives]:
            inside = [r for r in ranked if rows[r[1]][0] != label and -30 * mine <= -100 * r[0] <= -90 * mine]
            found += [(anchor, positive, i + 1, key, -mine, -score) for i, (score, key) in enumerate(inside[:negatives])]
    return sorted(found)


def test_hard_negatives_equal_a_plain_search(spark, monkeypatch):
    x = made_up_vectors(600, 5, spread=12)  # so coarse that many scores tie
    labels = [i % 4 if i % 3 else 0 for i in range(600)]
    labels[10] = 77  # an anchor without positives
    rows = [(i, v.tolist(), labels[i]) for i, v in enumerate(x)]
    rows[20:24] = [(20, None, 1), (21, rows[21][1], None), (None, rows[22][1], 1), (23, [0] * 5, 2)]
    rows[30] = (30, [0] * 5, 1)  # every score is zero
    table = spark.createDataFrame([(*r, "clash") for r in [*rows, rows[40]]], "vec_id long, embedding array<long>, label int, slot string")
    expected = plain_negatives(rows)
    assert len(expected) > 1000
    for per_block in (4096, 7):  # the second spreads the anchors over several blocks
        monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", per_block)
        found = hard_negatives.mine_hard_negatives(table.repartition(5), F.col("vec_id") % 10 == 0)
        assert sorted(map(tuple, found.collect())) == expected
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).isEmpty()
