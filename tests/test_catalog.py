"""File catalog and coverage checks on a made-up listing with junk names."""

from __future__ import annotations

import datetime as dt

import pytest

import os
import tempfile

from claimkit.sources.catalog import (
    file_catalog,
    folder_listing,
    missing_months,
    select_versions,
    snapshot_sync_plan,
)

from .conftest import rows

T = dt.datetime(2023, 1, 1)


@pytest.fixture(scope="module")
def listing(spark):
    names = [
        ("sia/dados", "PACE2101.dbc"), ("sia/dados", "PACE2101.dbc"), ("sia/dados", "pace2102a.dbc"),
        ("sia/dados", "PASP2103b.DBC"), ("sia/dados", "PACE21.dbc"), ("sia/dados", "PACE2113.dbc"),
        ("sia/dados", "PACE2105.DBC.tmp"), ("sih/dados", "RDCE2101.dbc"), ("sih/dados", "RDSP2107 (copia).dbc"),
        ("sigtap", "TabelaUnificada_202011_v1.zip"), ("sigtap", "TabelaUnificada_202012_v1.zip"),
        ("sigtap", "TabelaUnificada_202012_v2.zip"), ("sigtap", "LEIAME.pdf"),
    ]
    return spark.createDataFrame([(d, n, 10, T) for d, n in names],
                                 "directory string, file_name string, size_bytes long, modified timestamp")


def test_file_catalog_parses_and_drops_junk(spark, listing):
    got = sorted(rows(file_catalog(listing, types=["pa"])))
    assert [r[1] for r in got] == ["PACE2101.dbc", "PASP2103b.DBC", "pace2102a.dbc"]
    assert got[2][2:] == ("PA", "CE", dt.date(2021, 2, 1))
    assert rows(file_catalog(listing, states=["sp"], start="202103", end="202103"))[0][1] == "PASP2103b.DBC"


def test_missing_months_pooled_and_by_state(spark, listing):
    pooled = sorted(rows(missing_months(listing, "PA", ["CE", "SP"], "202101", "202104")))
    assert pooled == [(None, "202104")]
    by_state = sorted(rows(missing_months(listing, "PA", ["CE", "SP"], "202101", "202104", by_state=True)))
    assert by_state == [("CE", "202103"), ("CE", "202104"), ("SP", "202101"), ("SP", "202102"), ("SP", "202104")]


def test_select_versions_latest_list_and_range(spark, listing):
    latest = sorted(rows(select_versions(listing)))
    assert latest == [("202012", "TabelaUnificada_202012_v1.zip"), ("202012", "TabelaUnificada_202012_v2.zip")]
    assert [r[0] for r in rows(select_versions(listing, newer=False, months=["202011"]))] == ["202011"]
    assert len(rows(select_versions(listing, newer=False, start="202011", end="202012"))) == 3


def test_sync_plan_reports_stale_only_for_ranges(spark, listing):
    stored = spark.createDataFrame([("202010",), ("202011",)], "version string")
    assert sorted(rows(snapshot_sync_plan(listing, stored))) == [("202012", "load")]
    got = sorted(rows(snapshot_sync_plan(listing, stored, newer=False, start="202011", end="202012")))
    assert got == [("202010", "stale"), ("202012", "load")]


def test_catalog_of_a_real_folder(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ["PACE2101.dbc", "PACE2103.dbc", "pace2102a.DBC", "PACE21.dbc", "notes.txt"]:
        with open(os.path.join(folder, name), "wb") as f:
            f.write(b"x" * 3)
    listing = folder_listing(spark, folder, directory="sia/dados")
    assert {r.file_name for r in listing.collect()} == {
        "PACE2101.dbc", "PACE2103.dbc", "pace2102a.DBC", "PACE21.dbc", "notes.txt"}
    assert {r.size_bytes for r in listing.collect()} == {3}
    assert [r.file_name for r in file_catalog(listing, directory="sia/dados", types=["PA"]).orderBy("file_name").collect()] == [
        "PACE2101.dbc", "PACE2103.dbc", "pace2102a.DBC"]
    assert rows(missing_months(listing, "PA", ["CE"], "202101", "202104")) == [(None, "202104")]
