"""Each batch job equals its reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest
from compare import diff, duck

from eventide.plans import batch
from eventide.plans.reference_sql import ORACLES

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, data_dir, folder, name):
    tables_dir = os.path.join(data_dir, folder)
    if not os.path.isdir(tables_dir):
        tables_dir = os.path.join(os.path.dirname(data_dir.rstrip("/")), folder)
    got = getattr(batch, name)(spark, tables_dir)
    want = duck(tables_dir).execute(ORACLES[name])
    want_rows = want.fetchall()
    spark_rows = [tuple(r[c] for c in got.columns) for r in got.collect()]
    assert [d[0] for d in want.description] == got.columns
    problem = diff(spark_rows, want_rows)
    assert not problem, problem
