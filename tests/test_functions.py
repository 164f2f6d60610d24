"""Column rules on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from claimkit.functions import (
    admission_columns,
    code_label,
    complexity,
    diagnosis_or_default,
    month_columns,
    municipality_code,
    parse_money,
    parse_quantity,
    procedure_segments,
    record_instrument,
    state_of_file,
    subfunding,
    trim_all,
    unknown_residence,
    value_type,
)


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_municipality_code_cuts_only_seven_characters(spark):
    got = one_col(spark, ["2304400", "230440", "12345678", "", None, "23044 0"], municipality_code)
    assert got == ["230440", "230440", "12345678", "", None, "23044 "]


def test_state_of_file_is_trimmed_and_upper(spark):
    assert one_col(spark, ["PAce2201.dbc", "PA c2201", None], state_of_file) == ["CE", "C", None]


def test_procedure_segments_and_prefixes(spark):
    df = spark.createDataFrame([("0301010072",), ("ab",), (None,)], "c string")
    seg = procedure_segments("c")
    rows = df.select(*[v.alias(k) for k, v in seg.items()]).collect()
    assert tuple(rows[0]) == ("03", "01", "01", "03", "0301", "030101")
    assert tuple(rows[1]) == ("ab", "", "", "ab", "ab", "ab")
    assert tuple(rows[2]) == (None,) * 6


def test_code_label_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("1", "A"), ("2", None), (None, "C"), ("4", "")], "c string, n string")
    assert [r[0] for r in df.select(code_label("c", "n")).collect()] == ["1-A", None, None, "4-"]


def test_month_columns(spark):
    df = spark.createDataFrame([("202203",), (" 202201 ",), ("202113",), ("20211",), (None,), ("abcdef",)], "m string")
    cols = month_columns("m", "p")
    rows = df.select(*[v.alias(k) for k, v in cols.items()]).collect()
    assert rows[0]["p_date"] == dt.date(2022, 3, 1)
    assert (rows[0]["p_year"], rows[0]["p_month"], rows[0]["p_ym"]) == (2022, 3, "202203")
    assert (rows[0]["p_my"], rows[0]["p_month_label"]) == ("03-2022", "03 - Março")
    assert rows[1]["p_month_label"] == "01 - Janeiro"
    for r in rows[2:]:
        assert set(r.asDict().values()) == {None}


def test_admission_columns_survive_impossible_dates(spark):
    df = spark.createDataFrame([("20220230",), ("20221015",), ("abcd1299",), (None,)], "d string")
    cols = admission_columns("d")
    rows = df.select(*[v.alias(k) for k, v in cols.items()]).collect()
    assert rows[0]["admission_date"] is None
    assert (rows[0]["admission_year"], rows[0]["admission_month"], rows[0]["admission_ym"]) == (2022, 2, "202202")
    assert rows[0]["admission_my"] == "02-2022"
    assert rows[1]["admission_date"] == dt.date(2022, 10, 15)
    assert (rows[2]["admission_year"], rows[2]["admission_month"]) == (None, 12)
    assert set(rows[3].asDict().values()) == {None}


def test_parse_quantity(spark):
    values = ["12", "12.0", "1e+05", "12.5", "12,50", "", " 7 ", "NaN", "-3", "+4", None, "1e+40"]
    assert one_col(spark, values, parse_quantity) == [12, 12, 100000, None, None, None, 7, None, -3, 4, None, None]


def test_parse_money_rounds_half_up(spark):
    values = ["12.345", "-12.345", "1e+05", "12,50", "abc", "0.005", None]
    want = [Decimal("12.35"), Decimal("-12.35"), Decimal("100000.00"), None, None, Decimal("0.01"), None]
    assert one_col(spark, values, parse_money) == want


def test_enums_decode_exact_text_only(spark):
    assert one_col(spark, ["1", "2", "3", " 1", None], value_type) == [
        "Servico Hospitalar", "Servico Profissional", None, None, None]
    assert one_col(spark, ["C", "I", "P", "S", "c", None], record_instrument) == [
        "BPA - Consolidado", "BPA - Individualizado", "APAC - Procedimento Principal",
        "APAC - Procedimento Secundario", None, None]
    assert one_col(spark, ["0", "3", "4"], complexity) == ["0-Não se Aplica", "3-Alta Complexidade", None]


def test_subfunding_falls_back_on_funding_code(spark):
    df = spark.createDataFrame(
        [("040001-ACOES", "04"), (None, "01"), (None, "06"), (None, "07"), (None, "99"), (None, None)],
        "r string, f string",
    )
    got = [r[0] for r in df.select(subfunding("r", "f")).collect()]
    assert got == ["040001-ACOES", "Atenção Básica (PAB)", "Média e Alta Complexidade (MAC)",
                   "Vigilância em Saúde", None, None]


def test_diagnosis_default(spark):
    assert one_col(spark, ["A00-Colera", None], diagnosis_or_default) == ["A00-Colera", "0000-Nao informado"]


def test_unknown_residence_rule(spark):
    df = spark.createDataFrame([("999999", "X"), (None, "X"), ("230440", "Fortaleza")], "c string, n string")
    assert [r[0] for r in df.select(unknown_residence("c", "n")).collect()] == ["Nao informado", None, "Fortaleza"]


def test_trim_all_removes_every_kind_of_trailing_space(spark):
    df = spark.createDataFrame(
        [(" a ", "b\t 　", None, 7)], "s string, t string, u string, n int"
    )
    row = trim_all(df).collect()[0]
    assert tuple(row) == (" a", "b", None, 7)
