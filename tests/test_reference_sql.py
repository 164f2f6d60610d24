"""Every job that has a reference statement returns what the statement
returns, as a multiset of rows with the same column names, on the smallest
tables and on the tables full of NULLs, repeats and junk."""

from __future__ import annotations

import collections

import pytest

from claimkit.plans import jobs
from claimkit.plans.reference_sql import statements

from .conftest import duck, rows

STATEMENTS = statements()


def _same(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    got = rows(df)
    rel = duck(folder).sql(STATEMENTS[name])
    want = rel.fetchall()
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    a, b = collections.Counter(got), collections.Counter(want)
    assert a == b, f"only in job: {list((a - b).elements())[:3]}; only in SQL: {list((b - a).elements())[:3]}"


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_small_tables(spark, small_dir, name):
    _same(spark, small_dir, name)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_odd_tables(spark, odd_dir, name):
    _same(spark, odd_dir, name)
