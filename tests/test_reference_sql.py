"""Each job against its reference SQL in DuckDB, on the small tables and on the odd-rows copy."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from feedlens import jobs
from feedlens.plans.reference_sql import reference_names, reference_sql
from tests.conftest import duckdb_views

NAMES = reference_names()


def _key(row: tuple) -> tuple:
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        elif isinstance(v, (dt.datetime, dt.date)):
            out.append((2, v.isoformat()))
        else:
            out.append((3, repr(v)))
    return tuple(out)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, list) or isinstance(b, list):
        return list(a) == list(b)
    return a == b


def assert_same_rows(got: list[tuple], want: list[tuple]) -> None:
    assert len(got) == len(want), f"row counts differ: {len(got)} != {len(want)}"
    got_sorted = sorted(got, key=_key)
    want_sorted = sorted(want, key=_key)
    for g, w in zip(got_sorted, want_sorted):
        assert len(g) == len(w) and all(_same(x, y) for x, y in zip(g, w)), f"{g} != {w}"


def _compare(spark, folder: str, name: str) -> None:
    df = getattr(jobs, name)(spark, folder)
    got = [tuple(r) for r in df.collect()]
    con = duckdb_views(folder)
    rel = con.execute(reference_sql(name))
    columns = [d[0] for d in rel.description]
    want = rel.fetchall()
    assert columns == df.columns
    assert_same_rows(got, want)


@pytest.mark.parametrize("name", NAMES)
def test_small_tables_match_reference(spark, small_dir, name):
    _compare(spark, small_dir, name)


@pytest.mark.parametrize("name", NAMES)
def test_odd_rows_match_reference(spark, odd_dir, name):
    _compare(spark, odd_dir, name)
