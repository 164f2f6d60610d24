"""Late bills, tariffs and care regions on small rows, against values worked out by hand
or by plain Python."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from claimkit.operators.joins import compact_versions
from claimkit.operators.regions import care_regions, connected_by_destination
from claimkit.plans.billing import audit_outpatient_tariffs, forecast_late_billing

CLAIM = "PA_CODUNI string, PA_MVM string, PA_CMP string, PA_PROC_ID string, PA_QTDAPR string, PA_VALAPR string"


def claim(served, billed, value, establishment="1", code="a", quantity="1"):
    return (establishment, billed, served, code, quantity, value)


def test_late_bills_are_added_to_young_months(spark):
    rows = [
        claim("202101", "202101", "100"), claim("202101", "202102", "50"), claim("202101", "202103", "30"),
        claim("202102", "202102", "200"), claim("202102", "202103", "100"),
        claim("202103", "202103", "10"), claim("202103", "202103", "junk"),
        claim("202104", "202103", "9"), claim("202012", "202101", "9"), claim(None, "202101", "9"),
    ]
    got = {r.service_ym: r for r in forecast_late_billing(spark.createDataFrame(rows, CLAIM), "202101", "202103").collect()}
    assert set(got) == {"202101", "202102", "202103"}
    # Months grow by 450/300 in their first month and by 180/150 in their second.
    assert (got["202101"].expected_value, got["202101"].completeness) == (180.0, 1.0)
    assert got["202102"].expected_value == pytest.approx(300 * 1.2)
    assert got["202103"].expected_value == pytest.approx(10 * 1.5 * 1.2)
    assert got["202103"].billed_value == Decimal("10.00")


def test_a_window_of_one_month_and_no_claims(spark):
    rows = spark.createDataFrame([claim("202101", "202101", None)], CLAIM)
    assert [tuple(r) for r in forecast_late_billing(rows, "202101", "202101").collect()] == [("202101", Decimal(0), 0.0, None)]
    assert forecast_late_billing(rows.limit(0), "202101", "202112").isEmpty()


def test_overpaid_and_underpaid_lines_do_not_offset(spark):
    prices = [("202101", "a", Decimal(250)), ("202102", "a", Decimal(300)), ("202101", "b", Decimal(0))]
    tariffs = compact_versions(spark.createDataFrame(prices, "version string, code string, cents decimal(12,0)"), ["code"], ["cents"])
    rows = [
        claim("202101", "202102", "6.00", quantity="2"), claim("202102", "202102", "2.50"),
        claim("202103", "202102", "9"), claim("202101", "202102", "9", quantity="x"), claim("202101", "202102", "1", code="b"),
        claim("202101", None, "2.50", establishment=None),
    ]
    got = {r.PA_CODUNI: tuple(r)[1:] for r in audit_outpatient_tariffs(spark.createDataFrame(rows, CLAIM), tariffs).collect()}
    assert got["1"] == ("202102", 5, 3, Decimal("9.50"), Decimal("8.00"), Decimal("2.00"), Decimal("0.50"))
    assert got[None] == (None, 1, 1, Decimal("2.50"), Decimal("2.50"), Decimal(0), Decimal(0))


def test_regions_of_chains_and_circles_equal_plain_search(spark):
    rng = random.Random(3)
    # A chain of 40 places, a circle of 12, and places that choose at random.
    way = {i: max(i - 1, 0) for i in range(40)} | {40 + i: 40 + (i + 5) % 12 for i in range(12)}
    way |= {i: rng.randrange(60, 160) for i in range(60, 160)}
    names = {i: f"{rng.random():.9f}" for i in way}
    group = {i: i for i in way}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in way.items():
        group[top(a)] = top(b)
    members = {}
    for i in way:
        members.setdefault(top(i), []).append(names[i])
    want = {name: min(m) for m in members.values() for name in m}
    links = spark.createDataFrame([(names[a], names[b]) for a, b in way.items()], "place string, destination string")
    assert {r.place: r.region for r in connected_by_destination(links).collect()} == want


def test_two_regions_stay_apart_despite_a_few_travellers(spark):
    flows = [("a1", "a2", 9), ("a1", "b1", 2), ("a2", "a2", 5), ("a3", "a2", 4), ("b1", "b2", 3), ("b1", "b3", 3), ("b3", "a1", 1), ("b3", "b1", 2)]
    got = care_regions(spark.createDataFrame(flows, "residence string, provider string, admissions long")).collect()
    assert sorted(tuple(r) for r in got) == [
        ("a1", "a2", "a1", 3, 11, 9), ("a2", "a2", "a1", 3, 5, 5), ("a3", "a2", "a1", 3, 4, 4),
        ("b1", "b2", "b1", 3, 6, 6), ("b2", None, "b1", 3, 0, 0), ("b3", "b1", "b1", 3, 3, 2),
    ]
    empty = spark.createDataFrame([], "residence string, provider string, admissions long")
    assert care_regions(empty).isEmpty()
