"""Label tables and labelled claims with every expected value written by hand.

The codes, names and claims are made up for the tests: two snapshot months, one
procedure that is renamed in the second, one that is revoked there, a blank
rubric, an establishment with several trade names and the unknown residence.
"""

from __future__ import annotations

from datetime import datetime

import pytest

from claimkit.operators.joins import nearest_versions
from claimkit.plans.dimensions import (
    IncompleteRegistryError,
    dim_diagnosis,
    dim_establishment,
    dim_municipality,
    dim_occupation,
    dim_procedure,
    registry_completeness,
)
from claimkit.plans.enrich import (
    enrich_admissions,
    enrich_outpatient,
    enrich_rejections,
    enrich_services,
    join_nearest_procedure,
)
from claimkit.plans.labels import LabelTables
from claimkit.plans.reports import report, required_versions
from claimkit.sources.snapshots import IncompleteSnapshotError

from .conftest import rows

JANUARY = "TabelaUnificada_202201_v2201191116.zip"
FEBRUARY = "TabelaUnificada_202202_v2202272055.zip"

FIELDS = {
    "tb_procedimento": {
        "CO_PROCEDIMENTO": 10, "NO_PROCEDIMENTO": 20, "TP_COMPLEXIDADE": 1, "CO_FINANCIAMENTO": 2, "CO_RUBRICA": 6,
    },
    "tb_grupo": {"CO_GRUPO": 2, "NO_GRUPO": 20},
    "tb_sub_grupo": {"CO_GRUPO": 2, "CO_SUB_GRUPO": 2, "NO_SUB_GRUPO": 20},
    "tb_forma_organizacao": {"CO_GRUPO": 2, "CO_SUB_GRUPO": 2, "CO_FORMA_ORGANIZACAO": 2, "NO_FORMA_ORGANIZACAO": 20},
    "tb_financiamento": {"CO_FINANCIAMENTO": 2, "NO_FINANCIAMENTO": 20},
    "tb_rubrica": {"CO_RUBRICA": 6, "NO_RUBRICA": 20},
    "tb_ocupacao": {"CO_OCUPACAO": 6, "NO_OCUPACAO": 20},
    "tb_cid": {"CO_CID": 4, "NO_CID": 20},
}
BOTH_MONTHS = {
    "tb_grupo": [("03", "Clinica"), ("04", "Cirurgia")],
    "tb_sub_grupo": [("03", "01", "Consultas"), ("04", "01", "Pequenas")],
    "tb_forma_organizacao": [("03", "01", "01", "Atendimento"), ("04", "01", "01", "Suturas")],
    "tb_financiamento": [("01", "PAB"), ("04", "FAEC"), ("06", "MAC")],
    "tb_rubrica": [("060001", "Rubrica um"), ("", "Sem codigo")],
    "tb_ocupacao": [("225125", "Medico clinico")],
    "tb_cid": [("A90", "Dengue"), ("B342", "Coronavirus")],
}
SUTURE = ("0401010020", "Sutura", "2", "06", "060001")
PROCEDURES = {
    JANUARY: [("0301010010", "Consulta", "1", "01", ""), SUTURE, ("0501010030", "Transplante", "3", "04", "")],
    FEBRUARY: [("0301010010", "Consulta médica", "1", "01", ""), SUTURE],
}

VISIT = ("03-Clinica", "0301-Consultas", "030101-Atendimento", "1-Atenção Básica", "01-PAB", "Atenção Básica (PAB)")
SUTURE_LABELS = (
    "0401010020-Sutura", "04-Cirurgia", "0401-Pequenas", "040101-Suturas", "2-Média Complexidade", "06-MAC",
    "060001-Rubrica um",
)
TRANSPLANT_LABELS = ("0501010030-Transplante", None, None, None, "3-Alta Complexidade", "04-FAEC", None)
PROCEDURE = ["label", "group", "subgroup", "form", "complexity", "funding", "subfunding"]
RESIDENCE = [f"residence_{part}" for part in ("municipality", "region", "microregion", "mesoregion", "state")]
PROVIDER = ["provider_municipality_code", "provider_municipality", "provider_region", "establishment"]


def archive_lines(archive):
    for table, widths in FIELDS.items():
        records = PROCEDURES[archive] if table == "tb_procedimento" else BOTH_MONTHS[table]
        layout, start = ["Coluna,Tamanho,Inicio,Fim,Tipo"], 1
        for name, width in widths.items():
            layout.append(f"{name},{width},{start},{start + width - 1},VARCHAR2")
            start += width
        data = ["".join(value.ljust(width) for value, width in zip(r, widths.values())) for r in records]
        for member, text in ((f"{table}_layout.txt", layout), (f"{table}.txt", data)):
            for number, line in enumerate(text, 1):
                yield archive, member, number, line.encode("latin-1")


@pytest.fixture(scope="module")
def lines(spark):
    data = [*archive_lines(JANUARY), *archive_lines(FEBRUARY)]
    return spark.createDataFrame(data, "archive string, member string, line_no int, line binary")


@pytest.fixture(scope="module")
def municipalities(spark):
    ceara = (23, "Ceará", ("Nordeste",))
    data = [(2304400, "Fortaleza", ("Micro F", ("Meso F", ceara))), (3550308, "São Paulo", None)]
    return spark.createDataFrame(
        data,
        "id long, nome string, microrregiao struct<nome string, mesorregiao struct<nome string, "
        "UF struct<id long, nome string, regiao struct<nome string>>>>",
    )


@pytest.fixture(scope="module")
def registry(spark):
    data = [
        ("0000001", "202201", "STCE2201.dbc"),
        ("0000009", "202201", "STCE2201.dbc"),
        ("0000001", "202202", "STCE2202.dbc"),
        ("0000002", "202202", "STSP2202.dbc"),
    ]
    return spark.createDataFrame(data, "CNES string, COMPETEN string, source_file string")


@pytest.fixture(scope="module")
def names(spark):
    data = [("0000001", "HOSPITAL B"), ("0000001", "HOSPITAL A  "), ("0000001", None), ("0000009", "CLOSED")]
    return spark.createDataFrame(data, "CNES string, FANTASIA string")


@pytest.fixture(scope="module")
def listing(spark):
    """Registry files; that of PB holds no rows, and that of SP comes in two parts."""
    files = ["STCE2201.dbc", "STSP2201.dbc", "STCE2202.dbc", "stsp2202a.dbc", "STSP2202b.dbc", "STPB2202.dbc", "STCE2213.dbc"]
    data = [("cnes/st", name) for name in files + files[:2]] + [("sia/dados", "STMG2201.dbc"), ("cnes/st", "LTMG2201.dbc")]
    return spark.createDataFrame(data, "directory string, file_name string")


@pytest.fixture(scope="module")
def tables(lines, municipalities, registry, names, listing):
    built = LabelTables(lines, municipalities, registry, names, listing, expected_states=3)
    yield built
    built.release()


def text_rows(spark, columns, *data):
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in columns.split()))


def test_procedures_of_each_month(lines):
    assert sorted(rows(dim_procedure(lines))) == [
        ("202201", "0301010010", "0301010010-Consulta", *VISIT),
        ("202201", "0401010020", *SUTURE_LABELS),
        ("202201", "0501010030", *TRANSPLANT_LABELS),
        ("202202", "0301010010", "0301010010-Consulta médica", *VISIT),
        ("202202", "0401010020", *SUTURE_LABELS),
    ]


def test_diagnoses_and_occupations(lines):
    assert sorted(rows(dim_diagnosis(lines))) == [
        ("202201", "A90", "A90-Dengue"),
        ("202201", "B342", "B342-Coronavirus"),
        ("202202", "A90", "A90-Dengue"),
        ("202202", "B342", "B342-Coronavirus"),
    ]
    assert sorted(rows(dim_occupation(lines))) == [
        ("202201", "225125", "Medico clinico", "225125-Medico clinico"),
        ("202202", "225125", "Medico clinico", "225125-Medico clinico"),
    ]


def test_municipalities(municipalities):
    assert sorted(rows(dim_municipality(municipalities))) == [
        ("230440", "Fortaleza", "Micro F", "Meso F", 23, "Ceará", "Nordeste"),
        ("355030", "São Paulo", None, None, None, None, None),
    ]


def test_establishments_of_the_latest_month(registry, names, listing):
    assert sorted(rows(registry_completeness(listing, 3))) == [("202201", 2, False), ("202202", 3, True)]
    assert sorted(rows(dim_establishment(registry, names, listing, 3))) == [
        ("0000001", "HOSPITAL A  ", "202202", "0000001-HOSPITAL A"),
        ("0000002", None, "202202", None),
    ]
    with pytest.raises(IncompleteRegistryError, match="files from 3 states, expected 27; without a file: AC, .*PA, PE, "):
        dim_establishment(registry, names, listing)


OUTPATIENT = (
    "PA_CODUNI PA_UFMUN PA_MUNPCN PA_MVM PA_CMP PA_PROC_ID PA_CIDPRI PA_CBOCOD PA_DOCORIG "
    "PA_QTDAPR PA_QTDPRO PA_VALAPR PA_VALPRO"
)


@pytest.fixture(scope="module")
def outpatient(spark):
    return text_rows(
        spark,
        OUTPATIENT,
        # Billed in February for January: labels of January.
        ("0000001", "230440", "999999", "202202", "202201", "0301010010", "A90 ", "225125", "I", "2", "3", "10.50", "12"),
        # A code that February no longer has, an unknown diagnosis and a closed establishment.
        ("0000009", "3550308", "2304400", "202202", "202202", "0501010030", "Z999", "1", "X", "1", "1", "7", "7"),
    )


def test_outpatient_claims(tables, outpatient):
    columns = ["service_ym", "processing_ym", *(f"procedure_{p}" for p in PROCEDURE), "diagnosis", "occupation",
               "record_instrument", "frequency", "qty_presented", "value_approved", "value_presented"]
    labelled = enrich_outpatient(outpatient, tables).orderBy("service_ym")
    assert rows(labelled.select(columns)) == [
        ("202201", "202202", "0301010010-Consulta", *VISIT, "A90-Dengue", "Medico clinico", "BPA - Individualizado",
         2, 3, 10.5, 12),
        ("202202", "202202", *[None] * 7, "0000-Nao informado", None, None, 1, 1, 7, 7),
    ]
    assert rows(labelled.select(RESIDENCE + PROVIDER)) == [
        (*["Nao informado"] * 5, "230440", "Fortaleza", "Nordeste", "0000001-HOSPITAL A"),
        ("Fortaleza", "Nordeste", "Micro F", "Meso F", "Ceará", "355030", "São Paulo", None, None),
    ]


ADMISSION = "source_file CNES MUNIC_MOV MUNIC_RES ANO_CMPT MES_CMPT N_AIH PROC_REA DIAG_PRINC VAL_TOT"


@pytest.fixture(scope="module")
def admissions(spark):
    return text_rows(
        spark, ADMISSION,
        ("RDCE2202.dbc", "0000001", "230440", "999999", "2022", "2", "77", "0301010010", "B342", "100.25"),
    )


def test_admissions_and_rejections(tables, admissions):
    columns = ["aih_status", "processing_ym", "processing_month_label", "procedure_label", "diagnosis", "value_total",
               "frequency", "aih_number", *RESIDENCE, *PROVIDER]
    want = ("202202", "02 - Fevereiro", "0301010010-Consulta médica", "B342-Coronavirus", 100.25, 1, "77",
            "Nao informado", None, "Nao informado", "Nao informado", "Nao informado",
            "230440", "Fortaleza", "Nordeste", "0000001-HOSPITAL A")
    for enriched, status in ((enrich_admissions, "Aprovada"), (enrich_rejections, "Rejeitada")):
        (row,) = rows(enriched(admissions, tables).select(columns))
        assert tuple(float(v) if c == "value_total" else v for c, v in zip(columns, row)) == (status, *want)


@pytest.fixture(scope="module")
def services(spark):
    return text_rows(
        spark,
        "source_file SP_CNES SP_M_HOSP SP_M_PAC SP_AA SP_MM SP_DTINTER SP_NAIH SP_PROCREA SP_ATOPROF SP_CIDPRI SP_PF_CBO "
        "IN_TP_VAL SP_QT_PROC SP_QTD_ATO SP_U_AIH SP_VALATO",
        ("SPCE2201.dbc", "0000001", "230440", "999999", "2022", "01", "20211230", "77", "0401010020", "0501010030",
         "A90", "225125", "2", "1", "4", "1", "5"),
    )


def test_services_label_both_procedures(tables, services):
    labelled = enrich_services(services, tables)
    assert rows(labelled.select([f"{role}_{p}" for role in ("procedure", "secondary") for p in PROCEDURE])) == [
        (*SUTURE_LABELS, *TRANSPLANT_LABELS)
    ]
    assert rows(labelled.select("admission_my", "processing_my", "value_type", "occupation", "qty_acts", *RESIDENCE)) == [
        ("12-2021", "01-2022", "Servico Profissional", "225125-Medico clinico", 4, *[None] * 5)
    ]


def test_snapshot_months_that_claims_need(outpatient, admissions):
    assert sorted(rows(required_versions(outpatient, "PA"))) == [("202201",), ("202202",)]
    assert rows(required_versions(admissions, "RD")) == [("202202",)]


def test_report_fails_on_an_incomplete_snapshot(lines, municipalities, registry, names, listing, admissions):
    gap = (lines.archive == FEBRUARY) & (lines.member == "tb_rubrica_layout.txt")
    tables = LabelTables(lines.where(~gap), municipalities, registry, names, listing, expected_states=3)
    with pytest.raises(IncompleteSnapshotError, match="202202:tb_rubrica_layout.txt"):
        report("RD", admissions, tables, "CE", "202202", "202202")
    found = report("RD", admissions, tables, "CE", "202202", "202202", on_incomplete="warn")
    assert rows(found.report.select("aih_number", "procedure_label")) == [("77", None)]
    assert rows(found.unresolved) == [("main", "0301010010")]
    tables.release()


def test_saved_report_has_its_audits_beside_it(spark, tables, services, tmp_path):
    second = services.selectExpr(
        "* except (source_file, SP_MM)", "'SPCE2202.dbc' as source_file", "'2' as SP_MM"
    )
    codes = spark.range(60).selectExpr("'SPCE2202.dbc' as source_file", "concat('99', id) as SP_ATOPROF")
    many = second.drop("SP_ATOPROF").join(codes, "source_file").unionByName(second)
    listing = spark.createDataFrame(
        [("sih/dados", "SPCE2202.dbc", 10, datetime(2023, 1, 1))],
        "directory string, file_name string, size_bytes long, modified timestamp",
    )
    found = report(
        "SP", many, tables, "CE", "202202", "202203", listing=listing, save_csv=True, csv_folder=str(tmp_path)
    )
    assert found.report.count() == 61
    saved = rows(spark.read.option("header", True).csv(f"{found.csv_path}_missing_months").select("ym"))
    assert saved == [("202203",)]
    saved = rows(spark.read.option("header", True).csv(f"{found.csv_path}_unresolved_codes"))
    assert sorted(saved) == sorted([("secondary", f"99{i}") for i in range(60)] + [("secondary", "0501010030")])


def test_labels_of_the_nearest_snapshot(spark, tables):
    asked = [
        ("0501010030", "202204", "202201", -3, "0501010030-Transplante"),
        ("0301010010", "202112", "202201", 1, "0301010010-Consulta"),
        ("0301010010", "202202", "202202", 0, "0301010010-Consulta médica"),
        ("0301010010", "203001", "202202", -95, "0301010010-Consulta médica"),
        ("0301010010", "202213", None, None, None),
        ("9999999999", "202201", None, None, None),
        (None, None, None, None, None),
    ]
    claims = text_rows(spark, "code month", *[a[:2] for a in asked])
    found = join_nearest_procedure(claims, tables, "code", "month", "procedure")
    assert set(rows(found.select("code", "month", "snapshot_used", "months_away", "procedure_label"))) == set(asked)


def test_a_month_between_two_snapshots_goes_to_the_nearer_one(spark):
    held = spark.createDataFrame([("a", 10, 12), ("a", 15, 15), ("a", 16, 20), ("a", 30, 31)], "code string, first_month int, last_month int")
    found = nearest_versions(held, ["code"]).orderBy("held_from").select("first_month", "last_month", "held_from", "held_to")
    assert rows(found) == [(0, 13, 10, 12), (14, 15, 15, 15), (16, 25, 16, 20), (26, 119999, 30, 31)]
