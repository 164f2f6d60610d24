"""Landing, streams, CSV and incremental loads: reruns change nothing."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from claimkit.sources.landing import MissingColumnsError, land_claims
from claimkit.sources.sinks import csv_frame, rendered_field, write_partitioned, write_report_csv
from claimkit.specs import ADMISSION_COLUMNS, REQUIRED_COLUMNS
from claimkit.streaming.landing import stream_land

from .conftest import rows

RD = REQUIRED_COLUMNS["RD"]


def _rd(spark, files):
    data = []
    for i, f in enumerate(files):
        data.append((f, *[f"{c}{i}" for c in RD]))
    return spark.createDataFrame(data, "source_file string, " + ", ".join(f"{c} string" for c in RD))


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_landing_twice_equals_one_run_and_keeps_other_partitions(spark):
    target = f"{_scratch()}/landed"
    raw = _rd(spark, ["RDCE2101.dbc", "rdce2101.dbc", "RDSP2102a.dbc", "RDSP2113.dbc", "PACE2101.dbc", "RDCE21.dbc"])
    first = sorted(rows(land_claims(raw, "RD", target, start="202101", end="202101")))
    assert [(r[0], r[1]) for r in first] == [("CE", "202101"), ("CE", "202101")]
    land_claims(raw, "RD", target, start="202102", end="202102")
    again = sorted(rows(land_claims(raw, "RD", target, start="202101", end="202101")))
    assert [(r[0], r[1]) for r in again] == [("CE", "202101"), ("CE", "202101"), ("SP", "202102")]


def test_landing_fails_on_a_missing_column(spark):
    raw = _rd(spark, ["RDCE2101.dbc"]).drop("VAL_TOT")
    with pytest.raises(MissingColumnsError):
        land_claims(raw, "RD", f"{_scratch()}/landed")


def test_stream_landing_brings_a_partition_together(spark):
    """Rows of one state and month that arrive in several files are written as one."""
    base = _scratch()
    raw = _rd(spark, ["RDCE2101.dbc"] * 40)
    raw.repartition(4).write.parquet(f"{base}/source")
    advisory = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    stream_land(
        spark, f"{base}/source", raw.schema, "RD", f"{base}/table", f"{base}/quarantine", f"{base}/checkpoint"
    ).await_termination()
    landed = spark.read.parquet(f"{base}/table")
    assert landed.count() == 40
    assert len(landed.inputFiles()) == 1
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == advisory


def test_stream_landing_restarts_without_loss_or_doubles(spark):
    base = _scratch()
    source = f"{base}/in"
    raw = _rd(spark, ["RDCE2101.dbc", "RDCE2101.dbc", "junk.txt"])
    raw.coalesce(1).write.parquet(f"{source}/batch1")
    kwargs = dict(target=f"{base}/table", quarantine=f"{base}/quarantine", checkpoint=f"{base}/checkpoint")
    stream_land(spark, f"{source}/*", raw.schema, "RD", **kwargs).await_termination()
    # A second run with nothing new adds nothing; new files are picked up once.
    stream_land(spark, f"{source}/*", raw.schema, "RD", **kwargs).await_termination()
    _rd(spark, ["RDSP2203.dbc"]).coalesce(1).write.parquet(f"{source}/batch2")
    stream_land(spark, f"{source}/*", raw.schema, "RD", **kwargs).await_termination()
    landed = spark.read.parquet(kwargs["target"])
    assert landed.count() == 3
    assert spark.read.parquet(kwargs["quarantine"]).select("source_file").collect()[0][0] == "junk.txt"


@pytest.fixture(scope="module")
def report(spark):
    # Made-up establishment names with separators, quotes and accents.
    names = ['Hospital; Central', 'Casa "Boa"', "São José", "", None]
    data = []
    for i, n in enumerate(names):
        row = {c: None for c in ADMISSION_COLUMNS}
        row.update(aih_number=f"{i:013d}", establishment=n, value_total=f"{i}.5{i}", frequency="1")
        data.append(tuple(row[c] for c in ADMISSION_COLUMNS))
    df = spark.createDataFrame(data, ", ".join(f"`{c}` string" for c in ADMISSION_COLUMNS))
    return df.select(*[F.col(c).cast("decimal(18,2)") if c == "value_total" else
                       F.col(c).cast("bigint") if c == "frequency" else F.col(c).cast("string")
                       for c in ADMISSION_COLUMNS])


def test_csv_is_written_with_brazilian_decimals_and_read_back(spark, report):
    path = f"{_scratch()}/outputSIH_RD"
    assert write_report_csv(report, "RD", path)
    back = spark.read.options(sep=";", header=True, quote='"', escape='"', multiLine=True).csv(path)
    got = sorted((r["Sequencial"], r["Valor Total"], r["Hospital (CNES)"]) for r in back.collect())
    assert got == [("0000000000000", "0,50", "Hospital; Central"), ("0000000000001", "1,51", 'Casa "Boa"'),
                   ("0000000000002", "2,52", "São José"), ("0000000000003", "3,53", None),
                   ("0000000000004", "4,54", None)]
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path) if f.endswith(".csv"))
    assert '"Hospital; Central"' in text and '"Casa ""Boa"""' in text
    rendered = [r[0] for r in csv_frame(report, "RD").select(rendered_field(F.col("`Hospital (CNES)`"))).collect()]
    for field in rendered:
        assert field == "" or field in text


def test_empty_report_writes_nothing(spark, report):
    path = f"{_scratch()}/outputSIH_RD"
    assert not write_report_csv(report.limit(0), "RD", path)
    assert not os.path.exists(path)


def test_mixed_input_gives_one_file_per_small_partition(spark, tmp_path):
    rows = spark.range(4000, numPartitions=16).selectExpr("id", "cast(id % 5 as string) as ym")
    write_partitioned(rows, str(tmp_path / "table"), ["ym"])
    files = [f for f in (tmp_path / "table").rglob("*.parquet")]
    assert len(files) == 5
    assert spark.read.parquet(str(tmp_path / "table")).count() == 4000
