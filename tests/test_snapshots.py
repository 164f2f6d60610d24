"""Code-table snapshots: decoding, layouts that change, several archives
for one month, missing members."""

from __future__ import annotations

import pytest

from claimkit.sources.snapshots import (
    IncompleteSnapshotError,
    require_complete,
    scan_fixed_width,
    scan_layout,
    scan_snapshot_lines,
    snapshot_completeness,
)
from claimkit.specs import SNAPSHOT_MEMBERS

from .conftest import rows

A1 = "TabelaUnificada_202112_v2112010918.zip"
A2 = "TabelaUnificada_202201_v2201191116.zip"
A2_OLD = "TabelaUnificada_202201_v2201010000.zip"
A3 = "TabelaUnificada_202202_v2202272055.zip"


def _member(archive, member, lines, eol=b""):
    return [(archive, member, i + 1, line.encode("latin-1") + eol) for i, line in enumerate(lines)]


@pytest.fixture(scope="module")
def lines(spark):
    data = []
    # 2021-12: two fields, names padded, one line too short for the last field.
    data += _member(A1, "tb_grupo_layout.txt", ["Coluna,Tamanho,Inicio,Fim,Tipo", "CO_GRUPO,2,1,2,CHAR",
                                                 "NO_GRUPO,10,3,12,VARCHAR2", ""])
    data += _member(A1, "tb_grupo.txt", ["01AÇÃO      ", "02"])
    # 2022-01: a new field in front, lines ending in CR, one name with a
    # no-break space at its end.
    data += _member(A2, "tb_grupo_layout.txt", ["Coluna,Tamanho,Inicio,Fim,Tipo", " DT_X ,6,1,6,CHAR",
                                                 "CO_GRUPO,2,7,8,CHAR", "NO_GRUPO,10,9,18,VARCHAR2"], b"\r")
    data += _member(A2, "tb_grupo.txt", ["20220101PROC\xa0     "], b"\r")
    # An older archive of the same month that must not count.
    data += _member(A2_OLD, "tb_grupo_layout.txt", ["Coluna,Tamanho,Inicio,Fim,Tipo", "CO_GRUPO,2,1,2,CHAR"])
    data += _member(A2_OLD, "tb_grupo.txt", ["99"])
    # 2022-02 has data but no layout.
    data += _member(A3, "tb_grupo.txt", ["01X"])
    return spark.createDataFrame(data, "archive string, member string, line_no int, line binary")


def test_lines_are_decoded_from_latin1_and_lose_one_cr(spark, lines):
    got = sorted(rows(scan_snapshot_lines(lines, "tb_grupo.txt")))
    assert got == [("202112", A1, 1, "01AÇÃO      "), ("202112", A1, 2, "02"),
                   ("202201", A2, 1, "20220101PROC\xa0     "), ("202202", A3, 1, "01X")]


def test_layouts_skip_header_and_blank_lines(spark, lines):
    got = sorted(rows(scan_layout(lines)))
    assert ("202201", "tb_grupo", "DT_X", 6, 1, 6, "CHAR") in got
    assert len(got) == 5
    assert not any(r[0] == "202201" and r[4] == 1 and r[2] == "CO_GRUPO" for r in got)


def test_fixed_width_uses_each_month_own_layout(spark, lines):
    df = scan_fixed_width(lines, "tb_grupo")
    assert df.columns == ["version", "DT_X", "CO_GRUPO", "NO_GRUPO"]
    got = sorted(rows(df), key=str)
    assert got == sorted([
        ("202112", None, "01", "AÇÃO"),
        ("202112", None, "02", ""),
        ("202201", "202201", "01", "PROC"),
    ], key=str)


def test_fixed_width_fails_without_any_layout(spark, lines):
    with pytest.raises(ValueError):
        scan_fixed_width(lines, "tb_cid")


def test_completeness_lists_missing_members_and_absent_months(spark, lines):
    got = set(rows(snapshot_completeness(lines, ["202201", "202203"])))
    assert ("202203", None) in got
    assert ("202201", "tb_grupo.txt") not in got
    assert ("202201", "tb_cid.txt") in got
    assert len([g for g in got if g[0] == "202201"]) == len(SNAPSHOT_MEMBERS) - 2


def test_require_complete_raises_on_gaps(spark, lines):
    with pytest.raises(IncompleteSnapshotError):
        require_complete(lines, ["202112"])
