"""Plan shape of the labelling jobs: the claims never shuffle, filters reach
the Parquet scan, and no Python runs in the claim stage."""

from __future__ import annotations

import os

import pytest

from claimkit.plans import enrich, jobs
from claimkit.sources.tables import read_table


def _fact_path(plan):
    """Operator names from the root down every non-broadcast child."""
    names = []
    stack = [plan]
    while stack:
        node = stack.pop()
        name = node.nodeName()
        if name.startswith("AdaptiveSparkPlan"):
            stack.append(node.executedPlan())
            continue
        if name == "BroadcastExchange" or name.startswith("BroadcastQueryStage"):
            continue
        names.append(name)
        if name.startswith("ShuffleQueryStage") or name.startswith("TableCacheQueryStage"):
            stack.append(node.plan())
            continue
        children = node.children()
        for i in range(children.size()):
            stack.append(children.apply(i))
    return names, plan


def _scans(plan):
    out = []
    stack = [plan]
    while stack:
        node = stack.pop()
        if node.nodeName().startswith("AdaptiveSparkPlan"):
            stack.append(node.executedPlan())
            continue
        if node.nodeName().startswith("Scan parquet"):
            out.append(node)
        children = node.children()
        for i in range(children.size()):
            stack.append(children.apply(i))
    return out


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.mark.parametrize("family", ["PA", "RD", "SP"])
def test_labelling_is_one_map_stage_over_the_claims(spark, folder, family):
    tables = jobs.label_tables(spark, folder)
    df = enrich.enrich(family, jobs.claims(spark, folder, family), tables)
    df.write.format("noop").mode("overwrite").save()
    names, _ = _fact_path(df._jdf.queryExecution().executedPlan())
    assert not [n for n in names if n == "Exchange" or n.startswith("ShuffleQueryStage")], names
    assert not [n for n in names if "Python" in n or "ArrowEval" in n], names
    assert sum(1 for n in names if n.startswith("Scan parquet")) == 1, names


def test_establishment_filter_is_pushed_into_the_scan(spark, folder):
    tables = jobs.label_tables(spark, folder)
    rd = read_table(spark, folder, "approved_admissions")
    df = enrich.enrich_admissions(rd, tables, establishments=["2561493", "9819254"])
    df.write.format("noop").mode("overwrite").save()
    scans = [s for s in _scans(df._jdf.queryExecution().executedPlan()) if "approved_admissions" in s.toString()]
    pushed = scans[0].metadata().get("PushedFilters").get()
    assert "CNES" in pushed
    read_schema = scans[0].metadata().get("ReadSchema").get()
    assert "VAL_TOT" in read_schema and "SEXO" not in read_schema


@pytest.mark.parametrize("job", [jobs.enrich_outpatient, jobs.enrich_services])
def test_labelling_code_is_small_enough_to_be_compiled(spark, small_dir, job):
    """The JVM interprets methods of over 8,000 bytes, which is several times slower."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        stages = job(spark, small_dir)._jdf.queryExecution().debug().codegenToSeq()
        assert max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())) <= 8000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_levels_are_summed_up_where_the_establishment_is(spark, small_dir):
    """The 16 rows made of each sum are not shuffled before they are summed up again."""
    plan = jobs.production_totals_by_level(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(place_level" in line]
    assert exchanges and not [line for line in exchanges if "PA_CODUNI" in line]
