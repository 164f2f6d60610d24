"""Properties: parsers agree with plain-Python versions on generated text,
labelling does not depend on partitioning, and a report over a month range
equals the report over the same files chosen by folder."""

from __future__ import annotations

import calendar
import collections
import datetime as dt
import os
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimkit.functions import admission_columns, month_columns, parse_money, parse_quantity
from claimkit.plans import enrich, jobs, reports
from claimkit.specs import STATES

NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
MONTHS = ["Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho", "Julho", "Agosto", "Setembro",
          "Outubro", "Novembro", "Dezembro"]

texts = st.one_of(
    st.from_regex(r"\A[+-]?[0-9]{1,6}(\.[0-9]{1,4})?([eE][+-]?[0-9])?\Z"),
    st.from_regex(r"\A ?[0-9]{4}[01][0-9] ?\Z"),
    st.from_regex(r"\A[0-9]{8}\Z"),
    st.text(alphabet="0123456789 .,eE+-aN", max_size=9),
)


def quantity(s):
    t = s.strip(" ")
    if not NUMBER.fullmatch(t):
        return None
    try:
        d = Decimal(t)
    except InvalidOperation:
        return None
    if abs(d) >= Decimal(10) ** 20 or d != d.to_integral_value():
        return None
    return int(d)


def money(s):
    t = s.strip(" ")
    if not NUMBER.fullmatch(t):
        return None
    d = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return d if abs(d) < Decimal(10) ** 16 else None


def month(s):
    t = s.strip(" ")
    if not re.fullmatch(r"[0-9]{4}(0[1-9]|1[0-2])", t):
        return None, None
    return dt.date(int(t[:4]), int(t[4:]), 1), f"{t[4:]} - {MONTHS[int(t[4:]) - 1]}"


def admission(s):
    if not re.fullmatch(r"[0-9]{8}", s):
        return None
    y, m, d = int(s[:4]), int(s[4:6]), int(s[6:])
    if y < 1 or not 1 <= m <= 12 or not 1 <= d <= calendar.monthrange(y, m)[1]:
        return None
    return dt.date(y, m, d)


@settings(max_examples=4, deadline=None)
@given(st.lists(texts, min_size=1, max_size=150))
def test_parsers_agree_with_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    cal = month_columns("x", "m")
    got = df.select(
        "x", parse_quantity("x").alias("q"), parse_money("x").alias("v"),
        cal["m_date"].alias("d"), cal["m_month_label"].alias("l"),
        admission_columns("x")["admission_date"].alias("a"),
    ).collect()
    for r in got:
        assert r.q == quantity(r.x), r.x
        assert r.v == money(r.x), r.x
        assert (r.d, r.l) == month(r.x), r.x
        assert r.a == admission(r.x), r.x


def _folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_labelling_does_not_depend_on_partitioning(spark):
    folder = _folder()
    tables = jobs.label_tables(spark, folder)
    sp = jobs.claims(spark, folder, "SP")
    one = collections.Counter(tuple(r) for r in enrich.enrich_services(sp.coalesce(1), tables).collect())
    many = collections.Counter(tuple(r) for r in enrich.enrich_services(sp.repartition(13, F.rand(5)), tables).collect())
    assert one == many and sum(one.values()) == sp.count()


def test_range_report_equals_folder_style_report_on_the_same_files(spark):
    folder = _folder()
    tables = jobs.label_tables(spark, folder)
    rd = jobs.claims(spark, folder, "RD")
    months = [r[0] for r in rd.select(F.concat(F.lit("20"), F.substring("source_file", 5, 4))).distinct().collect()]
    start, end = min(months), max(months)
    by_range = reports.report("RD", rd, tables, list(STATES), start, end, on_incomplete="warn", audit=False).report
    selected = reports.select_claims(rd, "RD", list(STATES), start, end)
    by_files = reports.report_files("RD", selected, tables, list(STATES), on_incomplete="warn", audit=False).report
    a = collections.Counter(tuple(r) for r in by_range.collect())
    b = collections.Counter(tuple(r) for r in by_files.collect())
    assert a == b and sum(a.values()) > 0
