"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

import oracle
from campusflow.plans import comments, comments_sql, logs, logs_sql, rooms, rooms_sql, timetable, timetable_sql

PAIRS = [
    (plans, sql, name.lower())
    for plans, sql in [(logs, logs_sql), (rooms, rooms_sql), (timetable, timetable_sql), (comments, comments_sql)]
    for name in dir(sql)
    if name.isupper() and not name.startswith("_")
]


@pytest.fixture(scope="module")
def con(sf001):
    return oracle.duck(sf001)


@pytest.mark.parametrize("plans,sql,name", PAIRS, ids=[p[2] for p in PAIRS])
def test_matches_reference_sql(spark, sf001, con, plans, sql, name):
    df = getattr(plans, name)(spark, sf001)
    ok, only_spark, only_duck = oracle.compare(df, con, getattr(sql, name.upper()))
    assert ok, (only_spark, only_duck)


def test_odd_tables_match(spark):
    """The small copy with nulls, repeated rows and repeated keys gives the same answers."""
    folder = oracle.data_dir("odd")
    con = oracle.duck(folder)
    for plans, sql, name in PAIRS:
        ok, a, b = oracle.compare(getattr(plans, name)(spark, folder), con, getattr(sql, name.upper()))
        assert ok, (name, a, b)
