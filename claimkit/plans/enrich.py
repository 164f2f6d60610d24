"""Claim enrichment: one labelled output row per input row.

Each family's claims pass through the same plan: optional filters, then
left lookups against the label tables, then one projection into the
report's columns. Every lookup is unique on its key and every join is a
left join, so row count and repeated rows are preserved. With the label
tables broadcast, the whole plan is a single map-only stage over the
claims: no shuffle, and the filters reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import admission_columns, calendar_columns, month_index, padded_month, valid_month
from ..functions.cleaning import parse_money, parse_quantity
from ..functions.codes import municipality_code
from ..functions.enums import (
    diagnosis_or_default,
    record_instrument,
    unknown_residence,
    value_type,
)
from ..operators.filters import in_municipalities, membership
from ..operators.joins import lookup_join, versioned_join
from ..specs import (
    ADMISSION_COLUMNS,
    OUTPATIENT_COLUMNS,
    PROCEDURE_LABEL_FIELDS,
    SERVICE_COLUMNS,
    UNKNOWN_RESIDENCE_CODE,
)
from .labels import PROCEDURE_VALUES, LabelTables

RESIDENCE_FIELDS = {
    "nome_municipio": "residence_municipality",
    "nome_regiao": "residence_region",
    "nome_microrregiao": "residence_microregion",
    "nome_mesorregiao": "residence_mesoregion",
    "nome_estado": "residence_state",
}
PROVIDER_FIELDS = {
    "nome_municipio": "provider_municipality",
    "nome_regiao": "provider_region",
}


def claim_filters(
    df: DataFrame,
    municipality_column: str,
    establishment_column: str,
    municipalities: str | Iterable[str] | None = None,
    establishments: str | Iterable[str] | None = None,
) -> DataFrame:
    """Both optional filters at once (the enrichers' rule; the reports use
    the either-or ``scope_filter`` instead). 7-digit municipality ids are cut
    to 6 on both sides."""
    for cond in (
        in_municipalities(municipality_column, municipalities),
        membership(establishment_column, establishments),
    ):
        if cond is not None:
            df = df.filter(cond)
    return df


def join_geography(
    df: DataFrame,
    tables: LabelTables,
    residence: str | Column,
    provider: str | Column,
    residence_fields: dict[str, str] = RESIDENCE_FIELDS,
    provider_fields: dict[str, str] = PROVIDER_FIELDS,
    cut: bool = True,
) -> DataFrame:
    """Residence and provider names from the municipality dimension, each
    code cut to 6 characters when it has 7 (pass ``cut=False`` for codes
    already cut). No match gives NULL names."""
    res = municipality_code(residence) if cut else residence
    prov = municipality_code(provider) if cut else provider
    if residence_fields:
        df = lookup_join(df, tables.municipalities, [(res, "id_municipio")], residence_fields)
    if provider_fields:
        df = lookup_join(df, tables.municipalities, [(prov, "id_municipio")], provider_fields)
    return df


def join_procedure(
    df: DataFrame, tables: LabelTables, code: str, month: str | Column, prefix: str, month_is_index: bool = False
) -> DataFrame:
    """The seven procedure label columns of ``code`` in exactly ``month``,
    named ``<prefix>_label``, ``<prefix>_group``, ..."""
    return versioned_join(
        df,
        tables.procedures,
        code,
        month,
        {v: f"{prefix}_{f}" for v, f in zip(PROCEDURE_VALUES, PROCEDURE_LABEL_FIELDS)},
        month_is_index=month_is_index,
    )


def join_nearest_procedure(df: DataFrame, tables: LabelTables, code: str, month: str, prefix: str) -> DataFrame:
    """The seven procedure label columns of ``code`` from the snapshot nearest to
    ``month`` that has it, with ``snapshot_used`` (yyyyMM) and ``months_away`` (negative
    for an earlier snapshot). All are NULL for months that are none and unknown codes."""
    labels = {v: f"{prefix}_{f}" for v, f in zip(PROCEDURE_VALUES, PROCEDURE_LABEL_FIELDS)}
    held = {"held_from": "_from", "held_to": "_to"}
    found = versioned_join(df, tables.nearest_procedures, code, month, {**labels, **held})
    used = F.when(F.col("_from").isNotNull(), F.least(F.greatest(month_index(month), "_from"), "_to"))
    text = F.concat(F.lpad((F.floor(used / 12)).cast("string"), 4, "0"), F.lpad((used % 12 + 1).cast("string"), 2, "0"))
    return found.select(
        *df.columns,
        text.alias("snapshot_used"),
        (used - month_index(month)).alias("months_away"),
        *labels.values(),
    )


def join_diagnosis(
    df: DataFrame, tables: LabelTables, code: str, month: str | Column, month_is_index: bool = False
) -> DataFrame:
    """Diagnosis label of the trimmed code in exactly ``month``, defaulting
    to '0000-Nao informado'."""
    df = versioned_join(
        df, tables.diagnoses, F.trim(F.col(code)), month, {"label": "_diagnosis"}, month_is_index=month_is_index
    )
    return df.withColumn("diagnosis", diagnosis_or_default("_diagnosis")).drop("_diagnosis")


def join_establishment(df: DataFrame, tables: LabelTables, code: str) -> DataFrame:
    """Current establishment label by code alone, whatever the claim's month."""
    return lookup_join(df, tables.establishments, [(code, "CNES")], {"establishment": "establishment"})


def _residence_rule(code: str, keep_region: bool) -> list[Column]:
    out = []
    for name in RESIDENCE_FIELDS.values():
        if name == "residence_region" and not keep_region:
            rule = F.when(F.col(code) == UNKNOWN_RESIDENCE_CODE, F.lit(None).cast("string")).otherwise(F.col(name))
        else:
            rule = unknown_residence(code, name)
        out.append(rule.alias(name))
    return out


def _with_keys(
    df: DataFrame, columns: Sequence[str], residence: str, provider: str, version: Column, processing: str | None = None
) -> DataFrame:
    """The needed raw columns plus the lookup keys every join shares, each
    computed once: residence and provider codes cut to 6 characters, the
    snapshot month text and its month index, and the valid months that the
    calendar columns show. Sharing them keeps the generated code of the single
    fact stage small: the JVM does not compile a method of over 8,000 bytes."""
    keys = df.select(
        *columns,
        municipality_code(residence).alias("_res6"),
        municipality_code(provider).alias("_prov6"),
        version.alias("_ver"),
    )
    months = {"_month": month_index("_ver"), "_ver_ym": valid_month(F.trim("_ver"))}
    if processing is not None:
        months["_processing_ym"] = valid_month(F.trim(processing))
    return keys.withColumns(months)


def enrich_outpatient(
    facts: DataFrame,
    tables: LabelTables,
    municipalities: str | Iterable[str] | None = None,
    establishments: str | Iterable[str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Outpatient production (PA) -> labelled rows.

    Labels come from the snapshot of the row's *service* month (PA_CMP,
    exact match). Residence code 999999 names all five residence fields
    'Nao informado'. ``keep`` lists raw columns to carry through after the
    report columns.
    """
    tables.prepare("procedures", "diagnoses", "occupations", "municipalities", "establishments")
    df = claim_filters(facts, "PA_UFMUN", "PA_CODUNI", municipalities, establishments)
    raw = ["PA_CODUNI", "PA_MUNPCN", "PA_MVM", "PA_CMP", "PA_PROC_ID", "PA_CIDPRI", "PA_CBOCOD", "PA_DOCORIG",
           "PA_QTDAPR", "PA_QTDPRO", "PA_VALAPR", "PA_VALPRO"]
    df = _with_keys(df, list(dict.fromkeys(raw + list(keep))), "PA_MUNPCN", "PA_UFMUN", F.col("PA_CMP"), "PA_MVM")
    df = join_geography(df, tables, F.col("_res6"), F.col("_prov6"), cut=False)
    df = join_procedure(df, tables, "PA_PROC_ID", F.col("_month"), "procedure", month_is_index=True)
    df = join_diagnosis(df, tables, "PA_CIDPRI", F.col("_month"), month_is_index=True)
    df = versioned_join(df, tables.occupations, "PA_CBOCOD", F.col("_month"), {"name": "occupation"}, month_is_index=True)
    df = join_establishment(df, tables, "PA_CODUNI")
    cols = {
        **calendar_columns("_ver_ym", "service"),
        **calendar_columns("_processing_ym", "processing"),
        "procedure_code": F.col("PA_PROC_ID"),
        "record_instrument": record_instrument("PA_DOCORIG"),
        "frequency": parse_quantity("PA_QTDAPR"),
        "qty_presented": parse_quantity("PA_QTDPRO"),
        "value_approved": parse_money("PA_VALAPR"),
        "value_presented": parse_money("PA_VALPRO"),
        "provider_municipality_code": F.col("_prov6"),
    }
    df = df.select(
        *[c for c in df.columns if c not in cols and c not in RESIDENCE_FIELDS.values()],
        *_residence_rule("PA_MUNPCN", keep_region=True),
        *[v.alias(k) for k, v in cols.items()],
    )
    return df.select(*OUTPATIENT_COLUMNS, *keep)


def enrich_admissions(
    facts: DataFrame,
    tables: LabelTables,
    municipalities: str | Iterable[str] | None = None,
    establishments: str | Iterable[str] | None = None,
    status: str = "Aprovada",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Approved (RD) or rejected (RJ, ``status='Rejeitada'``) admissions ->
    labelled rows.

    Labels come from the snapshot of the processing month, ANO_CMPT plus
    MES_CMPT padded to two digits. Residence code 999999 names four residence
    fields 'Nao informado' and leaves the region NULL.
    """
    tables.prepare("procedures", "diagnoses", "municipalities", "establishments")
    df = claim_filters(facts, "MUNIC_MOV", "CNES", municipalities, establishments)
    raw = ["CNES", "MUNIC_RES", "N_AIH", "PROC_REA", "DIAG_PRINC", "VAL_TOT"]
    df = _with_keys(df, list(dict.fromkeys(raw + list(keep))), "MUNIC_RES", "MUNIC_MOV", padded_month("ANO_CMPT", "MES_CMPT"))
    df = join_geography(df, tables, F.col("_res6"), F.col("_prov6"), cut=False)
    df = join_procedure(df, tables, "PROC_REA", F.col("_month"), "procedure", month_is_index=True)
    df = join_diagnosis(df, tables, "DIAG_PRINC", F.col("_month"), month_is_index=True)
    df = join_establishment(df, tables, "CNES")
    cols = {
        **calendar_columns("_ver_ym", "processing"),
        "aih_status": F.lit(status),
        "procedure_code": F.col("PROC_REA"),
        "value_total": parse_money("VAL_TOT"),
        "frequency": F.lit(1).cast("bigint"),
        "aih_number": F.col("N_AIH"),
        "provider_municipality_code": F.col("_prov6"),
    }
    df = df.select(
        *[c for c in df.columns if c not in cols and c not in RESIDENCE_FIELDS.values()],
        *_residence_rule("MUNIC_RES", keep_region=False),
        *[v.alias(k) for k, v in cols.items()],
    )
    return df.select(*ADMISSION_COLUMNS, *keep)


def enrich_rejections(
    facts: DataFrame,
    tables: LabelTables,
    municipalities: str | Iterable[str] | None = None,
    establishments: str | Iterable[str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Rejected admissions (RJ): the admission rules with status 'Rejeitada'."""
    return enrich_admissions(facts, tables, municipalities, establishments, status="Rejeitada", keep=keep)


def enrich_services(
    facts: DataFrame,
    tables: LabelTables,
    municipalities: str | Iterable[str] | None = None,
    establishments: str | Iterable[str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Professional services (SP) -> labelled rows.

    Both procedure roles (main SP_PROCREA, secondary SP_ATOPROF) are looked
    up independently in the processing month's snapshot (SP_AA plus padded
    SP_MM). The occupation is labelled ``code-name``. Residence code 999999
    gets no special name.
    """
    tables.prepare("procedures", "diagnoses", "occupations", "municipalities", "establishments")
    df = claim_filters(facts, "SP_M_HOSP", "SP_CNES", municipalities, establishments)
    raw = ["SP_CNES", "SP_DTINTER", "SP_NAIH", "SP_PROCREA", "SP_ATOPROF", "SP_CIDPRI", "SP_PF_CBO", "IN_TP_VAL",
           "SP_QT_PROC", "SP_QTD_ATO", "SP_U_AIH", "SP_VALATO"]
    df = _with_keys(df, list(dict.fromkeys(raw + list(keep))), "SP_M_PAC", "SP_M_HOSP", padded_month("SP_AA", "SP_MM"))
    df = join_geography(df, tables, F.col("_res6"), F.col("_prov6"), cut=False)
    df = join_procedure(df, tables, "SP_PROCREA", F.col("_month"), "procedure", month_is_index=True)
    df = join_procedure(df, tables, "SP_ATOPROF", F.col("_month"), "secondary", month_is_index=True)
    df = join_diagnosis(df, tables, "SP_CIDPRI", F.col("_month"), month_is_index=True)
    df = versioned_join(df, tables.occupations, "SP_PF_CBO", F.col("_month"), {"label": "occupation"}, month_is_index=True)
    df = join_establishment(df, tables, "SP_CNES")
    cols = {
        **admission_columns("SP_DTINTER"),
        **calendar_columns("_ver_ym", "processing"),
        "qty_approved": parse_quantity("SP_QT_PROC"),
        "value_approved": parse_money("SP_VALATO"),
        "qty_acts": parse_quantity("SP_QTD_ATO"),
        "frequency": parse_quantity("SP_U_AIH"),
        "aih_number": F.col("SP_NAIH"),
        "procedure_code": F.col("SP_PROCREA"),
        "secondary_code": F.col("SP_ATOPROF"),
        "value_type": value_type("IN_TP_VAL"),
        "provider_municipality_code": F.col("_prov6"),
    }
    df = df.select(*[c for c in df.columns if c not in cols], *[v.alias(k) for k, v in cols.items()])
    return df.select(*SERVICE_COLUMNS, *keep)


ENRICHERS = {
    "PA": enrich_outpatient,
    "RD": enrich_admissions,
    "RJ": enrich_rejections,
    "SP": enrich_services,
}


def enrich(
    family: str,
    facts: DataFrame,
    tables: LabelTables,
    municipalities: str | Iterable[str] | None = None,
    establishments: str | Iterable[str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Dispatch to the family's enricher."""
    return ENRICHERS[family](facts, tables, municipalities, establishments, keep=keep)
