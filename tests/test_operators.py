"""Relational operators against brute-force versions on small rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from claimkit.functions.calendar import month_index
from claimkit.operators.dedup import first_per_key
from claimkit.operators.filters import optional_filter, scope_filter
from claimkit.operators.joins import compact_versions, lookup_join, prepare_lookup, versioned_join

from .conftest import rows


@pytest.fixture(scope="module")
def hospitals(spark):
    return spark.createDataFrame(
        [("1", "A"), ("2", "a"), ("3", None), ("1", "A"), ("4", " A")], "id string, cnes string"
    )


def test_optional_filter(spark, hospitals):
    assert optional_filter(hospitals, "cnes", None).count() == 5
    assert sorted(r.id for r in optional_filter(hospitals, "cnes", "A").collect()) == ["1", "1"]
    assert sorted(r.id for r in optional_filter(hospitals, "cnes", ["A", "a"]).collect()) == ["1", "1", "2"]
    assert optional_filter(hospitals, "cnes", []).count() == 0


CLAIMS = [("2304400", "E1"), ("230440", "E2"), ("355030", "E1"), ("355030", "E3"), (None, "E9")]


@pytest.mark.parametrize(
    "munis, estabs, want",
    [
        (["2304401"], ["E3"], {("2304400", "E1"), ("230440", "E2")}),  # municipality occurs: it wins
        (["111111"], ["E1"], {("2304400", "E1"), ("355030", "E1")}),  # falls back to establishments
        (None, None, set(CLAIMS)),  # nothing asked: every row
        (["111111"], ["E7"], set()),  # asked but absent: no row
        (None, ["E3"], {("355030", "E3")}),
    ],
)
def test_scope_filter_rules(spark, munis, estabs, want):
    df = spark.createDataFrame(CLAIMS, "m string, e string")
    assert set(rows(scope_filter(df, "m", "e", munis, estabs))) == want


def test_first_per_key_order_nulls_and_skew(spark):
    data = [("k", f"n{i:05d}", "x") for i in range(3000)] + [("k", None, "a"), ("j", None, "b"), ("j", None, "a")]
    df = spark.createDataFrame(data, "key string, name string, other string").repartition(7)
    got = dict((r.key, (r.name, r.other)) for r in first_per_key(df, ["key"], ["name"]).collect())
    assert got == {"k": ("n00000", "x"), "j": (None, "a")}


def test_lookup_join_broadcast_and_shuffle_agree(spark):
    facts = spark.createDataFrame([(str(i % 13),) for i in range(200)] + [(None,)], "k string")
    dim = spark.createDataFrame([(str(i), f"name{i}") for i in range(10)], "code string, name string")
    small = lookup_join(facts, prepare_lookup(dim), [("k", "code")], {"name": "label"})
    big = lookup_join(facts, prepare_lookup(dim, max_rows=0), [("k", "code")], {"name": "label"})
    assert small.count() == big.count() == 201
    assert sorted(rows(small), key=str) == sorted(rows(big), key=str)
    small.collect()
    plan = small._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_versioned_join_equals_exact_month_lookup(spark):
    rnd = random.Random(7)
    months = [f"{y}{m:02d}" for y in (2021, 2022) for m in range(1, 13) if f"{y}{m:02d}" != "202106"]
    dim_rows = []
    for code in ("a", "b", "c", "d"):
        name = "n0"
        for v in months:
            if rnd.random() < 0.2:
                continue  # the code is absent from this month
            if rnd.random() < 0.3:
                name = f"n{rnd.randint(0, 3)}"
            dim_rows.append((v, code, name))
    dim = spark.createDataFrame(dim_rows, "version string, code string, name string")
    fact_rows = [(rnd.choice("abcde"), rnd.choice(months + ["202106", "202113", "2021", None])) for _ in range(400)]
    facts = spark.createDataFrame(fact_rows, "code string, month string")
    intervals = compact_versions(dim, ["code"], ["name"])
    got = versioned_join(facts, intervals, "code", "month", {"name": "name"})
    lookup = {(c, v): n for v, c, n in dim_rows}
    want = [(c, m, lookup.get((c, m))) for c, m in fact_rows]
    assert sorted(rows(got), key=str) == sorted(want, key=str)
    assert intervals.count() < len(dim_rows)


def test_month_index_is_consecutive(spark):
    df = spark.createDataFrame([("202112",), ("202201",), ("202200",)], "m string")
    assert [r[0] for r in df.select(month_index("m")).collect()] == [2021 * 12 + 11, 2022 * 12, None]


PROC_FIELDS = ["label", "group", "subgroup", "form", "complexity", "funding", "subfunding"]


def _dim(spark, data):
    cols = ", ".join(f"procedure_{f} string" for f in PROC_FIELDS)
    full = [(v, c, *[f"{c}-{f}-{v}" for f in PROC_FIELDS]) for v, c in data]
    return spark.createDataFrame(full, f"version string, procedure_code string, {cols}")
