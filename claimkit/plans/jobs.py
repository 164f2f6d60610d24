"""Runnable jobs: each takes a Spark session and the folder holding the
input tables, and returns its result as a DataFrame.

These are the entry points a scheduler calls. They read the tables, fix the
run's parameters (the processing window below, all states, and selections
measured from the data where a job needs one), build the label tables once
and call the library operators. Jobs that write (landing, streams, CSV,
incremental loads) keep their output in a fresh folder under the session's
checkpoint folder (``spark.checkpoint.dir``), a shared location that
survives lost executors.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, StringType

from ..functions.calendar import admission_columns, month_columns, padded_month
from ..functions.cleaning import cast_measures as cast_measure_columns
from ..functions.cleaning import rtrim_white_space
from ..functions.cleaning import trim_all as trim_all_columns
from ..functions.codes import code_label as label_column
from ..functions.codes import municipality_code, procedure_segments, state_of_file
from ..functions.enums import unknown_residence as residence_rule
from ..functions.enums import value_type
from ..operators.dedup import first_per_key as first_row_per_key
from ..operators.filters import optional_filter as filter_optional
from ..operators.filters import scope_filter as filter_scope
from ..operators.regions import care_regions as regions_of_flows
from ..operators.revoked import recover_revoked as recover
from ..operators.revoked import revoked_code_catalog as revoked_catalog
from ..operators.revoked import unresolved_procedures as unresolved
from ..operators.successors import revoked_code_successors as successors
from ..session import run_folder
from ..sources import catalog as catalog_ops
from ..sources import archives, dbc, landing, sinks, snapshots
from ..sources.tables import FAMILY_TABLES, read_current_table, read_table, stream_glob
from ..specs import ADMISSION_HEADERS, REPORT_COLUMNS, REQUIRED_COLUMNS, STATES
from ..streaming.enrich import stream_enrich
from ..streaming.landing import stream_land
from . import billing, dimensions, enrich, incremental, panels, quality, reports
from .labels import LabelTables

log = logging.getLogger(__name__)

# Processing window of the scheduled runs: the months whose claim files the
# jobs select, inclusive.
RUN_START, RUN_END = "202101", "202212"

# The quarter the municipality slice lists.
SLICE_START, SLICE_END = "202201", "202203"

# Months in which revoked outpatient codes are looked up again, and which the
# repeated load of the procedure dimension covers.
HISTORY_START, HISTORY_END = "202001", "202212"

# The outpatient report of one municipality: the states whose files it reads, the
# state whose first municipality it takes (by its number), and the establishment
# that it falls back to.
SCOPED_STATES, SCOPED_PREFIX, SCOPED_ESTABLISHMENT = ("CE", "SP"), "35", "2561493"

# Code table whose fixed-width lines the slicing job shows, and the member
# whose decoded lines the line-scan job shows.
SLICED_TABLE = "tb_grupo"
SCANNED_MEMBER = "tb_procedimento.txt"

# The scheduled labelling jobs label the whole window even when a snapshot
# month lacks a member or the latest registry month lacks a state: claims of
# those months or establishments keep NULL labels and the gap is logged.
# Library callers, and the establishment dimension job, fail by default.
SCHEDULED_ON_INCOMPLETE = "warn"


# Inputs and parameters -------------------------------------------------------


def label_tables(spark: SparkSession, folder: str) -> LabelTables:
    """The label lookups of a folder, built lazily; gaps warn (see SCHEDULED_ON_INCOMPLETE)."""
    return LabelTables(
        read_current_table(spark, folder, "code_table_lines"),
        read_current_table(spark, folder, "municipalities"),
        read_current_table(spark, folder, "establishment_registry"),
        read_current_table(spark, folder, "establishment_names"),
        read_current_table(spark, folder, "file_listing"),
        on_incomplete=SCHEDULED_ON_INCOMPLETE,
    )


def claims(spark: SparkSession, folder: str, family: str) -> DataFrame:
    """The claim table of a family (PA, RD, RJ or SP)."""
    return read_table(spark, folder, FAMILY_TABLES[family])


def busiest(df: DataFrame, *columns: str, n: int = 1) -> list[tuple]:
    """The ``n`` most frequent non-NULL value combinations of ``columns``,
    ties broken by the values. One aggregate that combines map-side; only
    ``n`` rows reach the driver."""
    present = F.col(columns[0]).isNotNull()
    for c in columns[1:]:
        present = present & F.col(c).isNotNull()
    rows = (
        df.filter(present)
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.col("_n").desc(), *[F.col(c).asc() for c in columns])
        .limit(n)
        .collect()
    )
    return [tuple(r[c] for c in columns) for r in rows]


# Column rules --------------------------------------------------------------


def normalize_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Municipality codes cut to the 6-character claim form, and the state of
    each row's file."""
    pa = claims(spark, folder, "PA")
    return pa.select(
        "PA_UFMUN",
        "PA_MUNPCN",
        municipality_code("PA_UFMUN").alias("provider_code"),
        municipality_code("PA_MUNPCN").alias("residence_code"),
        state_of_file("source_file").alias("state"),
    )


def procedure_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Join segments and label prefixes of every distinct billed procedure."""
    codes = claims(spark, folder, "PA").select("PA_PROC_ID").distinct()
    return codes.select("PA_PROC_ID", *[c.alias(n) for n, c in procedure_segments("PA_PROC_ID").items()])


def code_label(spark: SparkSession, folder: str) -> DataFrame:
    """``CNES-trade name`` labels of the trade-name table."""
    names = read_current_table(spark, folder, "establishment_names")
    return names.select("CNES", "FANTASIA", label_column("CNES", rtrim_white_space("FANTASIA")).alias("label"))


def month_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar columns of every outpatient service and processing month."""
    pa = claims(spark, folder, "PA")
    cols = {**month_columns("PA_CMP", "service"), **month_columns("PA_MVM", "processing")}
    order = [f"{p}_{s}" for p in ("service", "processing") for s in ("date", "year", "month", "ym", "my", "month_label")]
    return pa.select("PA_CMP", "PA_MVM", *[cols[n].alias(n) for n in order])


def admission_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Admission date of every professional-service row, with year and month
    cut from the raw text."""
    sp = claims(spark, folder, "SP")
    cols = admission_columns("SP_DTINTER")
    order = ["admission_date", "admission_year", "admission_month", "admission_ym", "admission_my"]
    return sp.select("SP_DTINTER", *[cols[n].alias(n) for n in order])


def decode_enums(spark: SparkSession, folder: str) -> DataFrame:
    """Value-type labels of every professional-service row."""
    sp = claims(spark, folder, "SP")
    return sp.select("SP_NAIH", "IN_TP_VAL", value_type("IN_TP_VAL").alias("value_type"))


def first_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """One trade-name row per establishment: smallest trade name, then
    smallest legal name, NULLs last."""
    names = read_table(spark, folder, "establishment_names").select("CNES", "FANTASIA", "RAZ_SOCI")
    return first_row_per_key(names, ["CNES"], ["FANTASIA", "RAZ_SOCI"])


def subfunding_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Sub-funding label of every procedure and snapshot month."""
    return label_tables(spark, folder).procedure_dimension.select("version", "procedure_code", "procedure_subfunding")


def diagnosis_default(spark: SparkSession, folder: str) -> DataFrame:
    """Diagnosis label of every approved admission in its processing month,
    with the default label where the code has none."""
    tables = label_tables(spark, folder)
    rd = claims(spark, folder, "RD").withColumn("_version", padded_month("ANO_CMPT", "MES_CMPT"))
    labelled = enrich.join_diagnosis(rd, tables, "DIAG_PRINC", "_version")
    return labelled.select("N_AIH", "DIAG_PRINC", "diagnosis")


def unknown_residence(spark: SparkSession, folder: str) -> DataFrame:
    """Residence names of every outpatient row under the unknown-residence
    rule."""
    tables = label_tables(spark, folder)
    pa = claims(spark, folder, "PA").select("PA_MUNPCN")
    joined = enrich.join_geography(pa, tables, "PA_MUNPCN", "PA_MUNPCN", provider_fields={})
    return joined.select(
        "PA_MUNPCN", *[residence_rule("PA_MUNPCN", n).alias(n) for n in enrich.RESIDENCE_FIELDS.values()]
    )


def trim_all(spark: SparkSession, folder: str) -> DataFrame:
    """The trade-name table with trailing white space removed everywhere."""
    return trim_all_columns(read_table(spark, folder, "establishment_names").select("CNES", "FANTASIA", "RAZ_SOCI"))


def cast_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Outpatient quantities and values parsed from their text."""
    pa = claims(spark, folder, "PA").select("PA_QTDAPR", "PA_QTDPRO", "PA_VALAPR", "PA_VALPRO")
    return cast_measure_columns(pa, ["PA_QTDAPR", "PA_QTDPRO"], ["PA_VALAPR", "PA_VALPRO"])


# Code-table snapshots and dimensions -----------------------------------------


def scan_snapshot_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded procedure-table lines of every counted snapshot month."""
    return snapshots.scan_snapshot_lines(read_table(spark, folder, "code_table_lines"), SCANNED_MEMBER)


def scan_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Field descriptions of every layout member of every counted month."""
    return snapshots.scan_layout(read_table(spark, folder, "code_table_lines"))


def scan_fixed_width(spark: SparkSession, folder: str) -> DataFrame:
    """The procedure-group table sliced by each month's own layout."""
    return snapshots.scan_fixed_width(read_table(spark, folder, "code_table_lines"), SLICED_TABLE)


def dim_procedure(spark: SparkSession, folder: str) -> DataFrame:
    """Procedure labels per snapshot month: label, group, sub-group, form, complexity,
    funding and sub-funding, from complete archives only."""
    return dimensions.dim_procedure(read_table(spark, folder, "code_table_lines"))


def procedure_label_history(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive snapshot months in which each procedure kept its
    labels: when codes were renamed, regrouped or refunded."""
    return dimensions.procedure_label_history(label_tables(spark, folder).procedure_dimension)


def dim_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """Diagnosis code and code-name label per snapshot month."""
    return dimensions.dim_diagnosis(read_table(spark, folder, "code_table_lines"))


def dim_occupation(spark: SparkSession, folder: str) -> DataFrame:
    """Occupation code, name and code-name label per snapshot month."""
    return dimensions.dim_occupation(read_table(spark, folder, "code_table_lines"))


def dim_municipality(spark: SparkSession, folder: str) -> DataFrame:
    """One row per municipality with its micro-region, meso-region, state and region."""
    return dimensions.dim_municipality(read_table(spark, folder, "municipalities"))


def dim_establishment(spark: SparkSession, folder: str) -> DataFrame:
    """Establishments of the latest registry month labelled with their trade names;
    fails when a state has no file for that month."""
    names = ("establishment_registry", "establishment_names", "file_listing")
    return dimensions.dim_establishment(*(read_table(spark, folder, name) for name in names))


def select_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot archives of the processing window."""
    listing = read_table(spark, folder, "file_listing")
    return catalog_ops.select_versions(listing, newer=False, start=RUN_START, end=RUN_END).select(
        "version", "file_name"
    )


def snapshot_sync_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot months to load for the processing window, and stored months
    outside it."""
    listing = read_table(spark, folder, "file_listing")
    stored = read_table(spark, folder, "code_table_lines").select(
        snapshots.archive_version("archive").alias("version")
    )
    return catalog_ops.snapshot_sync_plan(listing, stored, newer=False, start=RUN_START, end=RUN_END)


def incremental_snapshot_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the procedure dimension for the processing window into a fresh
    table in two increments (the window's first year, then the whole
    window), so the second run adds only the months the first did not."""
    lines = read_table(spark, folder, "code_table_lines")
    listing = read_table(spark, folder, "file_listing")
    target = f"{run_folder(spark, 'procedure_dimension')}/table"
    catalog = snapshots.SnapshotCatalog.build(lines)
    first_year_end = f"{RUN_START[:4]}12"
    incremental.incremental_snapshot_load(
        lines, listing, target, newer=False, start=RUN_START, end=first_year_end, catalog=catalog
    )
    return incremental.incremental_snapshot_load(
        lines, listing, target, newer=False, start=RUN_START, end=RUN_END, catalog=catalog
    )


def incremental_snapshot_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Load the procedure dimension three times into one table: the first two years,
    then twice the whole history. The last run finds nothing to add."""
    lines = read_table(spark, folder, "code_table_lines")
    listing = read_table(spark, folder, "file_listing")
    target = f"{run_folder(spark, 'procedure_dimension')}/table"
    catalog = snapshots.SnapshotCatalog.build(lines)
    for end in ("202112", HISTORY_END, HISTORY_END):
        loaded = incremental.incremental_snapshot_load(
            lines, listing, target, newer=False, start=HISTORY_START, end=end, catalog=catalog
        )
    return loaded


# Enrichment and lookups ------------------------------------------------------


def enrich_outpatient(spark: SparkSession, folder: str) -> DataFrame:
    """Every outpatient row labelled from its service month's snapshot."""
    return enrich.enrich_outpatient(claims(spark, folder, "PA"), label_tables(spark, folder))


def enrich_admissions(spark: SparkSession, folder: str) -> DataFrame:
    """Every approved admission labelled from its processing month's snapshot."""
    return enrich.enrich_admissions(claims(spark, folder, "RD"), label_tables(spark, folder))


def enrich_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected admission labelled like the approved ones."""
    return enrich.enrich_rejections(claims(spark, folder, "RJ"), label_tables(spark, folder))


def enrich_services(spark: SparkSession, folder: str) -> DataFrame:
    """Every professional-service row labelled, both procedure roles included."""
    return enrich.enrich_services(claims(spark, folder, "SP"), label_tables(spark, folder))


def join_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Residence and provider names of every approved admission (no rule for
    the unknown-residence code)."""
    rd = claims(spark, folder, "RD").select("N_AIH", "MUNIC_RES", "MUNIC_MOV")
    return enrich.join_geography(rd, label_tables(spark, folder), "MUNIC_RES", "MUNIC_MOV")


def join_versioned(spark: SparkSession, folder: str) -> DataFrame:
    """The procedure labels of every outpatient row's exact service month."""
    pa = claims(spark, folder, "PA").select("PA_PROC_ID", "PA_CMP")
    return enrich.join_procedure(pa, label_tables(spark, folder), "PA_PROC_ID", "PA_CMP", "procedure")


def label_nearest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The procedure labels of every outpatient row from the snapshot nearest to its
    service month that has the code."""
    pa = claims(spark, folder, "PA").select("PA_PROC_ID", "PA_CMP")
    return enrich.join_nearest_procedure(pa, label_tables(spark, folder), "PA_PROC_ID", "PA_CMP", "procedure")


def join_procedure_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Main and secondary procedure labels of every professional-service row."""
    tables = label_tables(spark, folder)
    sp = claims(spark, folder, "SP").select(
        "SP_NAIH", "SP_PROCREA", "SP_ATOPROF", padded_month("SP_AA", "SP_MM").alias("version")
    )
    sp = enrich.join_procedure(sp, tables, "SP_PROCREA", "version", "procedure")
    return enrich.join_procedure(sp, tables, "SP_ATOPROF", "version", "secondary")


def join_establishment(spark: SparkSession, folder: str) -> DataFrame:
    """The current establishment label of every outpatient row."""
    pa = claims(spark, folder, "PA").select("PA_CODUNI", "PA_MVM")
    return enrich.join_establishment(pa, label_tables(spark, folder), "PA_CODUNI")


def scope_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Outpatient rows in scope when both the busiest provider municipality
    (in its 7-digit form when the municipality list has it) and the busiest
    establishment are requested: the municipality wins."""
    pa = claims(spark, folder, "PA")
    (muni,), = busiest(pa.select(municipality_code("PA_UFMUN").alias("m")), "m")
    (estab,), = busiest(pa, "PA_CODUNI")
    full = (
        read_table(spark, folder, "municipalities")
        .filter(F.substring(F.col("id").cast("string"), 1, 6) == muni)
        .select(F.col("id").cast("string").alias("id"))
        .limit(1)
        .collect()
    )
    requested = full[0]["id"] if full else muni
    rows = filter_scope(pa, "PA_UFMUN", "PA_CODUNI", [requested], [estab])
    return rows.select("source_file", "PA_CODUNI", "PA_UFMUN", "PA_PROC_ID", "PA_MVM")


def optional_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Approved admissions of the three busiest hospitals."""
    rd = claims(spark, folder, "RD")
    hospitals = [v for (v,) in busiest(rd, "CNES", n=3)]
    return filter_optional(rd, "CNES", hospitals).select("source_file", "N_AIH", "CNES", "MUNIC_MOV")


# Landing and streams ---------------------------------------------------------


_LANDED_ID = {"PA": "PA_CODUNI", "RD": "N_AIH", "RJ": "N_AIH", "SP": "SP_NAIH"}


def _land(spark: SparkSession, folder: str, family: str) -> DataFrame:
    target = f"{run_folder(spark, 'landed_' + family.lower())}/table"
    landed = landing.land_claims(
        claims(spark, folder, family),
        family,
        target,
        states=None,
        start=RUN_START,
        end=RUN_END,
        listing=read_table(spark, folder, "file_listing"),
    )
    return landed.select("uf", "ym", "source_file", _LANDED_ID[family])


def land_outpatient(spark: SparkSession, folder: str) -> DataFrame:
    """Outpatient rows of the processing window staged by state and month."""
    return _land(spark, folder, "PA")


def land_admissions(spark: SparkSession, folder: str) -> DataFrame:
    """Approved-admission rows of the processing window staged by state and month."""
    return _land(spark, folder, "RD")


def land_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected-admission rows of the processing window staged by state and month."""
    return _land(spark, folder, "RJ")


def land_services(spark: SparkSession, folder: str) -> DataFrame:
    """Professional-service rows of the processing window staged by state and month."""
    return _land(spark, folder, "SP")


def _stream_land(spark: SparkSession, folder: str, family: str) -> DataFrame:
    name = FAMILY_TABLES[family]
    base = run_folder(spark, "stream_landed_" + family.lower())
    schema = read_table(spark, folder, name).schema
    streams = stream_land(
        spark,
        stream_glob(folder, name),
        schema,
        family,
        f"{base}/table",
        f"{base}/quarantine",
        f"{base}/checkpoint",
    )
    streams.await_termination()
    landed = sinks.read_partitioned(spark, f"{base}/table", schema, ["uf", "ym"])
    return landed.select("uf", "ym", "source_file", _LANDED_ID[family])


def stream_land_outpatient(spark: SparkSession, folder: str) -> DataFrame:
    """Outpatient rows staged by a restartable stream, unparseable names quarantined."""
    return _stream_land(spark, folder, "PA")


def stream_land_services(spark: SparkSession, folder: str) -> DataFrame:
    """Professional-service rows staged by a restartable stream, unparseable names
    quarantined."""
    return _stream_land(spark, folder, "SP")


def _stream_enrich(spark: SparkSession, folder: str, family: str) -> DataFrame:
    name = FAMILY_TABLES[family]
    base = run_folder(spark, "stream_enriched_" + family.lower())
    schema = read_table(spark, folder, name).schema
    query = stream_enrich(
        spark, family, stream_glob(folder, name), schema, label_tables(spark, folder), f"{base}/table", f"{base}/checkpoint"
    )
    query.awaitTermination()
    return spark.read.parquet(f"{base}/table").select(*REPORT_COLUMNS[family])


def stream_enrich_admissions(spark: SparkSession, folder: str) -> DataFrame:
    """Label approved admissions as a stream into a Parquet table, then read
    the table back."""
    return _stream_enrich(spark, folder, "RD")


def stream_enrich_services(spark: SparkSession, folder: str) -> DataFrame:
    """Label professional services as a stream into a Parquet table, then
    read the table back."""
    return _stream_enrich(spark, folder, "SP")


# Catalog and coverage ----------------------------------------------------------


def load_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Registry rows of type ST, latest month, all states."""
    rows = landing.load_registry(read_table(spark, folder, "establishment_registry"), "ST", "all", newer=True)
    return rows.select("CNES", "COMPETEN", "CODUFMUN", "source_file")


def union_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Approved and rejected admissions stacked by column name."""
    stacked = landing.union_by_name(claims(spark, folder, "RD"), claims(spark, folder, "RJ"))
    return stacked.select("source_file", "N_AIH", "CNES", "MES_CMPT", "VAL_TOT")


def file_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Outpatient files of the processing window in the outpatient folder."""
    listing = read_table(spark, folder, "file_listing")
    return catalog_ops.file_catalog(listing, directory="sia/dados", types=["PA"], start=RUN_START, end=RUN_END)


def missing_months(spark: SparkSession, folder: str) -> DataFrame:
    """(state, month) pairs of the processing window with no outpatient file."""
    listing = read_table(spark, folder, "file_listing")
    return catalog_ops.missing_months(listing, "PA", list(STATES), RUN_START, RUN_END, by_state=True)


def snapshot_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Members missing from every snapshot month of the processing window."""
    months = [f"{y}{m:02d}" for y in range(int(RUN_START[:4]), int(RUN_END[:4]) + 1) for m in range(1, 13)]
    months = [m for m in months if RUN_START <= m <= RUN_END]
    return snapshots.snapshot_completeness(read_table(spark, folder, "code_table_lines"), months)


def registry_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per registry month, how many states sent files and whether all did."""
    return dimensions.registry_completeness(read_table(spark, folder, "file_listing"))


def required_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot months the outpatient files of the window need."""
    selected = reports.select_claims(claims(spark, folder, "PA"), "PA", list(STATES), RUN_START, RUN_END)
    return reports.required_versions(selected, "PA")


# Revoked codes and audits ----------------------------------------------------


def _snapshot_window(tables: LabelTables) -> tuple[str, str]:
    versions = tables.catalog.versions()
    return versions[0], versions[-1]


def unresolved_procedures(spark: SparkSession, folder: str) -> DataFrame:
    """Service procedure codes left without a label, per role."""
    report = enrich.enrich_services(claims(spark, folder, "SP"), label_tables(spark, folder))
    return unresolved(report, ("procedure", "secondary"))


def recover_revoked(spark: SparkSession, folder: str) -> DataFrame:
    """Unresolved approved admissions with procedure labels refilled from
    the earliest published snapshot holding the code."""
    tables = label_tables(spark, folder)
    report = enrich.enrich_admissions(claims(spark, folder, "RD"), tables)
    start, end = _snapshot_window(tables)
    return recover(report, tables.procedure_dimension, start, end, "procedure")


def recover_revoked_secondary(spark: SparkSession, folder: str) -> DataFrame:
    """Service rows with an unresolved secondary procedure, refilled from the
    earliest published snapshot holding the code."""
    tables = label_tables(spark, folder)
    report = enrich.enrich_services(claims(spark, folder, "SP"), tables)
    start, end = _snapshot_window(tables)
    return recover(report, tables.procedure_dimension, start, end, "secondary")


def recover_revoked_outpatient(spark: SparkSession, folder: str) -> DataFrame:
    """Unresolved outpatient rows with procedure labels refilled from the earliest
    snapshot holding the code, whatever the row's own month."""
    tables = label_tables(spark, folder)
    report = enrich.enrich_outpatient(claims(spark, folder, "PA"), tables)
    return recover(report, tables.procedure_dimension, HISTORY_START, HISTORY_END, "procedure")


def provider_production_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Outpatient production, approved and rejected admissions per provider
    municipality, processing month and procedure group."""
    families = [claims(spark, folder, family) for family in ("PA", "RD", "RJ")]
    return panels.provider_production_panel(*families, label_tables(spark, folder))


def production_totals_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Outpatient totals at every level of place and procedure, with the number of
    distinct establishments."""
    return panels.production_totals_by_level(claims(spark, folder, "PA"), read_table(spark, folder, "municipalities"))


def forecast_late_billing(spark: SparkSession, folder: str) -> DataFrame:
    """The final outpatient value to expect of each service month of the window."""
    return billing.forecast_late_billing(claims(spark, folder, "PA"), RUN_START, RUN_END)


def audit_outpatient_tariffs(spark: SparkSession, folder: str) -> DataFrame:
    """Per establishment and processing month, outpatient lines paid above or below the
    official tariff."""
    tariffs = billing.outpatient_tariffs(read_current_table(spark, folder, "code_table_lines"))
    return billing.audit_outpatient_tariffs(claims(spark, folder, "PA"), tariffs)


def care_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Municipalities grouped by where their residents are admitted to hospital."""
    known = dimensions.dim_municipality(read_current_table(spark, folder, "municipalities")).select("id_municipio")
    flows = claims(spark, folder, "RD").groupBy(
        municipality_code("MUNIC_RES").alias("residence"), municipality_code("MUNIC_MOV").alias("provider")
    )
    flows = flows.agg(F.count("*").alias("admissions"))
    for side in ("residence", "provider"):
        flows = flows.join(known.withColumnRenamed("id_municipio", side), side, "left_semi")
    return regions_of_flows(flows)


def reconcile_admission_services(spark: SparkSession, folder: str) -> DataFrame:
    """Per admission number, what was billed for the admission against the
    professional services billed under it."""
    return panels.reconcile_admission_services(*(claims(spark, folder, family) for family in ("RD", "RJ", "SP")))


def label_coverage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per family, rows of the processing window lacking each kind of label."""
    tables = label_tables(spark, folder)
    facts = {family: claims(spark, folder, family) for family in ("PA", "RD", "RJ", "SP")}
    return quality.label_coverage_counts(facts, tables, RUN_START, RUN_END)


def revoked_code_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Procedure codes that disappear between consecutive counted months."""
    tables = label_tables(spark, folder)
    return revoked_catalog(tables.procedure_dimension, tables.catalog.complete_versions())


def revoked_code_successors(spark: SparkSession, folder: str) -> DataFrame:
    """For each revoked procedure code, the codes with the most similar names in the
    month in which it disappeared."""
    tables = label_tables(spark, folder)
    dimension = tables.procedure_dimension.persist()
    revoked = revoked_catalog(dimension, tables.catalog.complete_versions())
    return successors(dimension, revoked)


# Reports ---------------------------------------------------------------------


def _report(spark: SparkSession, folder: str, family: str) -> DataFrame:
    result = reports.report(
        family,
        claims(spark, folder, family),
        label_tables(spark, folder),
        list(STATES),
        RUN_START,
        RUN_END,
        listing=read_table(spark, folder, "file_listing"),
        on_incomplete=SCHEDULED_ON_INCOMPLETE,
    )
    return result.report


def _report_files(spark: SparkSession, folder: str, family: str) -> DataFrame:
    result = reports.report_files(
        family,
        claims(spark, folder, family),
        label_tables(spark, folder),
        list(STATES),
        on_incomplete=SCHEDULED_ON_INCOMPLETE,
    )
    return result.report


def report_outpatient(spark: SparkSession, folder: str) -> DataFrame:
    """The outpatient report for all states over the processing window."""
    return _report(spark, folder, "PA")


def report_outpatient_scoped(spark: SparkSession, folder: str) -> DataFrame:
    """The outpatient report of one municipality, or of one establishment if the
    municipality has no rows."""
    number = F.col("id").cast("string")
    first = read_table(spark, folder, "municipalities").filter(number.startswith(SCOPED_PREFIX)).agg(F.min(number)).first()
    result = reports.report(
        "PA",
        claims(spark, folder, "PA"),
        label_tables(spark, folder),
        list(SCOPED_STATES),
        RUN_START,
        RUN_END,
        municipalities=[first[0]] if first[0] else None,
        establishments=[SCOPED_ESTABLISHMENT],
        listing=read_table(spark, folder, "file_listing"),
        on_incomplete=SCHEDULED_ON_INCOMPLETE,
    )
    return result.report


def report_raw_admissions(spark: SparkSession, folder: str) -> DataFrame:
    """The approved-admissions report straight from the compressed claim files and
    code-table archives. Both are decoded once into staged tables; claim files that
    cannot be read are listed in the log."""
    base = run_folder(spark, "raw_admissions")
    content = [F.col("file_name").alias("path"), "content"]
    files = read_table(spark, folder, "raw_claim_files").select(*content)
    files = files.filter(F.col("path").rlike(reports.family_file_pattern("RD", None)))
    dbc.decode_claim_files(files, REQUIRED_COLUMNS["RD"]).write.parquet(f"{base}/claims")
    archives.archive_table_lines(read_table(spark, folder, "raw_code_archives").select(*content)).write.parquet(
        f"{base}/code_table_lines"
    )
    staged = spark.read.parquet(f"{base}/claims")
    unreadable = staged.filter(F.col("problem").isNotNull()).orderBy("source_file").collect()
    if unreadable:
        listed = ", ".join(f"{r['source_file']} ({r['problem']})" for r in unreadable)
        log.warning("%d claim files cannot be read: %s", len(unreadable), listed)
    tables = LabelTables(
        spark.read.parquet(f"{base}/code_table_lines"),
        read_current_table(spark, folder, "municipalities"),
        read_current_table(spark, folder, "establishment_registry"),
        read_current_table(spark, folder, "establishment_names"),
        read_current_table(spark, folder, "file_listing"),
        on_incomplete=SCHEDULED_ON_INCOMPLETE,
    )
    rows = staged.filter(F.col("problem").isNull()).drop("problem")
    return reports.build_report("RD", rows, tables, on_incomplete=SCHEDULED_ON_INCOMPLETE).report


def report_admissions(spark: SparkSession, folder: str) -> DataFrame:
    """The approved-admissions report for all states over the processing window."""
    return _report(spark, folder, "RD")


def report_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """The rejected-admissions report for all states over the processing window."""
    return _report(spark, folder, "RJ")


def report_services(spark: SparkSession, folder: str) -> DataFrame:
    """The professional-services report for all states over the processing window."""
    return _report(spark, folder, "SP")


def report_outpatient_files(spark: SparkSession, folder: str) -> DataFrame:
    """The outpatient report over every file of every state, any month."""
    return _report_files(spark, folder, "PA")


def report_admissions_files(spark: SparkSession, folder: str) -> DataFrame:
    """The approved-admissions report over every file of every state, any month."""
    return _report_files(spark, folder, "RD")


def report_rejections_files(spark: SparkSession, folder: str) -> DataFrame:
    """The rejected-admissions report over every file of every state, any month."""
    return _report_files(spark, folder, "RJ")


def report_services_files(spark: SparkSession, folder: str) -> DataFrame:
    """The professional-services report over every file of every state, any month."""
    return _report_files(spark, folder, "SP")


def admissions_slice_municipality_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Approved admissions at the providers of the busiest (state,
    municipality) of the quarter, with the names of each processing month."""
    rd = claims(spark, folder, "RD")
    in_quarter = reports.select_claims(rd, "RD", None, SLICE_START, SLICE_END)
    _, state, _ = reports.family_files(rd, "RD")
    top = busiest(in_quarter.select(state.alias("uf"), municipality_code("MUNIC_MOV").alias("m")), "uf", "m")
    if not top:
        return enrich.enrich_admissions(rd.limit(0), label_tables(spark, folder))
    (uf, muni), = top
    result = reports.report(
        "RD", rd, label_tables(spark, folder), [uf], SLICE_START, SLICE_END, municipalities=[muni], audit=False,
        on_incomplete=SCHEDULED_ON_INCOMPLETE,
    )
    return result.report


# Sinks -----------------------------------------------------------------------

def display_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Every outpatient row labelled, under the headers of the published report."""
    return sinks.display_projection(enrich_outpatient(spark, folder), "PA")


def write_report_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the approved-admissions report as Brazilian-format CSV, then read
    the written lines back and return the fields as they appear in the file."""
    report = enrich.enrich_admissions(claims(spark, folder, "RD"), label_tables(spark, folder))
    path = f"{run_folder(spark, 'report_csv')}/outputSIH_RD"
    empty = StructType([StructField(n, StringType()) for n in ("aih_number", "value_total_text", "establishment_text")])
    if not sinks.write_report_csv(report, "RD", path):
        return spark.createDataFrame([], empty)
    # Fields may hold line breaks, so the parts are read as CSV and not line by line.
    texts = StructType([StructField(n, StringType()) for n in ADMISSION_HEADERS])
    written = spark.read.schema(texts).options(**sinks.CSV_OPTIONS, multiLine="true", enforceSchema="true").csv(path)
    return written.select(
        "aih_number",
        sinks.rendered_field(F.col("value_total")).alias("value_total_text"),
        sinks.rendered_field(F.col("establishment")).alias("establishment_text"),
    )
