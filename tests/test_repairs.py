"""Complete lists, current labels, patterns that do not pass a line feed, months that a
stopped run left partial, and files that broke off."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from claimkit.functions.calendar import MONTH_PATTERN
from claimkit.functions.cleaning import NUMBER_PATTERN
from claimkit.operators.filters import in_municipalities
from claimkit.plans import jobs
from claimkit.plans.dimensions import dim_procedure
from claimkit.sources import dbc
from claimkit.sources.catalog import FILE_NAME_PATTERN
from claimkit.sources.tables import read_table


def test_patterns_end_with_the_text(spark):
    texts = spark.createDataFrame([("202201", "12", "PACE2101.dbc")], "m string, n string, f string")
    for end, expected in (("", True), ("\n", False)):
        row = texts.select(
            *(
                F.concat(c, F.lit(end)).rlike(p)
                for c, p in (("m", MONTH_PATTERN), ("n", NUMBER_PATTERN), ("f", FILE_NAME_PATTERN))
            )
        ).first()
        assert tuple(row) == (expected,) * 3


def test_municipality_filter_reaches_the_scan(spark, tmp_path):
    codes = ["230440", "2304400", "23044", "23044001", "230441", None]
    spark.createDataFrame([(c,) for c in codes], "m string").write.parquet(f"{tmp_path}/t")
    table = spark.read.parquet(f"{tmp_path}/t")
    found = table.where(in_municipalities("m", ["2304400"]))
    assert sorted(r.m for r in found.collect()) == ["230440", "2304400"]
    assert "StringStartsWith(m,230440)" in found._jdf.queryExecution().executedPlan().toString()


def test_a_second_run_sees_changed_trade_names(spark, small_dir, tmp_path):
    folder = tmp_path / "tables"
    folder.mkdir()
    for name in os.listdir(small_dir):
        shutil.copyfile(f"{small_dir}/{name}", folder / name)
    renamed = lambda: any("NEW NAME" in str(r) for r in jobs.join_establishment(spark, str(folder)).collect())
    assert not renamed()
    names = spark.read.parquet(f"{small_dir}/establishment_names.parquet").withColumn("FANTASIA", F.lit("NEW NAME"))
    names.toPandas().to_parquet(f"{folder}/establishment_names.parquet")
    assert renamed()


def test_claim_files_that_broke_off_are_named_and_give_no_rows(spark, small_dir):
    files = read_table(spark, small_dir, "raw_claim_files").withColumnRenamed("file_name", "path")
    files = files.where("path rlike '(?i)^rd.*[.]dbc$'")
    rows = dbc.decode_claim_files(files, ["N_AIH", "VAL_TOT"])
    broken = {r.source_file for r in rows.where("problem is not null").collect()}
    held = {r.path: int.from_bytes(r.content[4:8], "little") for r in files.collect()}
    assert len(broken) == 2
    read = {r.source_file: r["count"] for r in rows.where("problem is null").groupBy("source_file").count().collect()}
    assert read == {name: n for name, n in held.items() if n and name not in broken}
    assert jobs.report_raw_admissions(spark, small_dir).count() == sum(read.values())
