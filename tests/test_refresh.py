"""Refreshed reports, successors of revoked codes and files that are sent again. The
claims, codes and names are made up for the tests."""

from __future__ import annotations

import itertools

import pytest
from claimkit.sources.tables import read_table
from claimkit.streaming.raw_files import landed_rows, stream_land_files, unreadable_files

from .conftest import rows
from .test_labelled_claims import  listing, municipalities, names, registry  # fixtures

ADMISSION = "source_file ANO_CMPT MES_CMPT N_AIH CNES MUNIC_MOV MUNIC_RES PROC_REA DIAG_PRINC VAL_TOT"


def admissions(spark, *found: tuple[str, str, str]):
    """Admissions by file, month of processing and number."""
    data = [
        (name, "2022", month, number, "0000001", "230440", "230440", "0401010020", "A90", "1.50")
        for name, month, number in found
    ]
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in ADMISSION.split()))


def months(report) -> dict[str, tuple[int, list[str]]]:
    out: dict[str, tuple[int, list[str]]] = {}
    for r in report.orderBy("aih_number").collect():
        out.setdefault(r.report_month, (r.built_in_run, []))[1].append(r.aih_number)
    return out


def test_files_that_come_again_add_no_rows(spark, small_dir, tmp_path):
    files = read_table(spark, small_dir, "raw_claim_files")
    arriving, table, columns = f"{tmp_path}/arriving", f"{tmp_path}/table", ["N_AIH", "VAL_TOT", "RACA_COR"]
    land = lambda: stream_land_files(spark, arriving, "RD", columns, table, f"{tmp_path}/state").awaitTermination()
    files.write.mode("append").parquet(arriving)
    land()
    first = sorted(map(str, landed_rows(spark, table, columns).collect()))
    broken = rows(unreadable_files(spark, table))
    land()  # a restart with nothing new
    files.write.mode("append").parquet(arriving)
    land()
    assert first == sorted(map(str, landed_rows(spark, table, columns).collect()))
    assert len(broken) == 2 and rows(unreadable_files(spark, table)) == broken
    held = {r.file_name: int.from_bytes(r.content[4:8], "little") for r in files.collect()}
    bad = {r[2] for r in broken}
    assert len(first) == sum(n for name, n in held.items() if name[:2].upper() == "RD" and name not in bad)
