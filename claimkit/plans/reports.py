"""End-to-end reports: select claim files, scope, label, audit, write.

One plan serves every family and every way of choosing files:

* by month range (``report``): files whose name month lies in the range,
  with a gap check against the published listing;
* by state only (``report_files``): every file of the family for the given
  states, whatever its month;
* from a folder of raw ``.dbc`` files (``report_folder``): files chosen by
  name, decoded once into a staging table, then as ``report_files``.

Claims arrive either as the raw decoded table (with a ``source_file``
column to parse) or as a landed table partitioned by ``uf`` and ``ym``; in
the second case the state and month filters prune partitions at the scan.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import padded_month, valid_month
from ..operators.filters import scope_filter
from ..sources.catalog import CLAIM_FILE_PATTERN, file_month, file_state, missing_months
from ..sources.sinks import write_report_csv
from ..sources.snapshots import IncompleteSnapshotError, snapshot_completeness
from ..specs import CSV_NAMES, PROVIDER_COLUMNS, REPORT_COLUMNS, REQUIRED_COLUMNS
from .enrich import enrich, join_procedure
from .labels import LabelTables

log = logging.getLogger(__name__)

ON_INCOMPLETE = ("fail", "warn")


@dataclass
class ReportResult:
    """A report and its audits, all lazy except what the run already logged.

    ``unresolved``: ``role, code`` of procedures left without a label.
    ``missing_months``: months of the range without a listed file (range
    reports with a listing only).
    """

    report: DataFrame
    unresolved: DataFrame
    missing_months: DataFrame | None = None
    csv_path: str | None = None


def _states(states: str | Iterable[str] | None) -> list[str] | None:
    if states is None:
        return None
    states = [states] if isinstance(states, str) else list(states)
    return [s.strip().upper() for s in states]


def family_files(facts: DataFrame, family: str) -> tuple[Column, Column, Column]:
    """(is this family's file, state, yyyyMM) for each claim row: taken from
    the landed partition columns when present, else parsed from
    ``source_file`` (``<family><UF><yyMM>[part].dbc``, case-insensitive)."""
    if "uf" in facts.columns and "ym" in facts.columns:
        return F.lit(True), F.col("uf"), F.col("ym")
    name = F.col("source_file")
    is_family = F.upper(F.substring(name, 1, 2)) == family
    return (
        is_family & name.rlike(CLAIM_FILE_PATTERN),
        file_state(name, CLAIM_FILE_PATTERN),
        file_month(name, CLAIM_FILE_PATTERN),
    )


def select_claims(
    facts: DataFrame,
    family: str,
    states: str | Iterable[str] | None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Rows of the family's files for the states (``None`` = all) and, when
    given, the inclusive month range of the file names. On raw rows the
    name is tested with one regular expression; state and month are then
    read at their fixed positions."""
    wanted = _states(states)
    if "uf" in facts.columns and "ym" in facts.columns:
        state, month = F.col("uf"), F.col("ym")
        cond = F.lit(True)
    else:
        name = F.col("source_file")
        state = F.upper(F.substring(name, 3, 2))
        month = F.concat(F.lit("20"), F.substring(name, 5, 4))
        mm = F.substring(name, 7, 2)
        cond = (F.upper(F.substring(name, 1, 2)) == family) & name.rlike(CLAIM_FILE_PATTERN)
        if start is not None or end is not None:
            cond = cond & (mm >= "01") & (mm <= "12")
    if wanted is not None:
        cond = cond & state.isin(wanted)
    if start is not None:
        cond = cond & (month >= start)
    if end is not None:
        cond = cond & (month <= end)
    return facts.filter(cond)


def select_claim_files(facts: DataFrame, family: str, states: str | Iterable[str] | None) -> DataFrame:
    """Rows whose file name starts with the family code and a listed state
    (case-insensitive), any month."""
    if "uf" in facts.columns and "ym" in facts.columns:
        wanted = _states(states)
        return facts if wanted is None else facts.filter(F.col("uf").isin(wanted))
    name = F.upper(F.col("source_file"))
    cond = F.substring(name, 1, 2) == family
    wanted = _states(states)
    if wanted is not None:
        cond = cond & F.substring(name, 3, 2).isin(wanted)
    return facts.filter(cond)


def required_versions(facts: DataFrame, family: str) -> DataFrame:
    """``version``: the snapshot months the selected claims need. Outpatient
    rows need their distinct valid service months (a file can hold late
    bills); the other families need their files' months."""
    if family == "PA":
        month = valid_month("PA_CMP")
    else:
        month = family_files(facts, family)[2]
    return facts.select(month.alias("version")).filter(F.col("version").isNotNull()).distinct()


def check_snapshots(tables: LabelTables, versions: DataFrame, on_incomplete: str) -> None:
    """Fail (or warn) when a needed snapshot month's archive lacks members.

    A needed month with no archive at all (a late bill older than the first
    published snapshot) is only logged: there is nothing to read for it, and
    its claims keep NULL labels. The needed months are few, so they are
    brought to the driver to name them in the message.
    """
    if on_incomplete not in ON_INCOMPLETE:
        raise ValueError(f"on_incomplete must be one of {ON_INCOMPLETE}")
    months = [r["version"] for r in versions.collect()]
    gaps = snapshot_completeness(tables.code_table_lines, months).orderBy("version", "member").collect()
    absent = [r["version"] for r in gaps if r["member"] is None]
    broken = [r for r in gaps if r["member"] is not None]
    if absent:
        log.warning(
            "%d needed snapshot months have no archive (%s); their claims keep NULL labels",
            len(absent),
            ", ".join(absent),
        )
    if not broken:
        return
    listed = ", ".join(f"{r['version']}:{r['member']}" for r in broken)
    message = f"{len(broken)} members missing from needed snapshot months: {listed}"
    if on_incomplete == "fail":
        raise IncompleteSnapshotError(message)
    log.warning("%s; claims of those months keep NULL labels", message)


# Procedure roles of each family: (role, code column); and the month the
# labels are taken from.
PROCEDURE_ROLES = {
    "PA": (("procedure", "PA_PROC_ID"),),
    "RD": (("procedure", "PROC_REA"),),
    "RJ": (("procedure", "PROC_REA"),),
    "SP": (("procedure", "SP_PROCREA"), ("secondary", "SP_ATOPROF")),
}


def label_month(family: str) -> Column:
    """The yyyyMM text whose snapshot labels a claim of the family."""
    if family == "PA":
        return F.col("PA_CMP")
    if family == "SP":
        return padded_month("SP_AA", "SP_MM")
    return padded_month("ANO_CMPT", "MES_CMPT")


def unresolved_codes(scoped: DataFrame, family: str, tables: LabelTables) -> DataFrame:
    """``role, code`` of the procedure codes that get no label, as
    ``unresolved_procedures`` finds them in the finished report, but computed
    from the distinct (role, code, month) rows of the claims: the aggregate
    combines map-side, so the audit reads two or three columns once and never
    repeats the full labelling."""
    roles = F.array(
        *[
            F.struct(F.lit("main" if role == "procedure" else role).alias("role"), F.col(code).alias("code"))
            for role, code in PROCEDURE_ROLES[family]
        ]
    )
    found = scoped.select(F.explode(roles).alias("found"), label_month(family).alias("month"))
    pairs = found.select("found.role", "found.code", "month").distinct()
    labelled = join_procedure(pairs, tables, "code", "month", "p")
    return labelled.filter(F.col("p_label").isNull()).select("role", "code").distinct()


def build_report(
    family: str,
    selected: DataFrame,
    tables: LabelTables,
    municipalities: str | Iterable[str] | None = None,
    establishments: str | Iterable[str] | None = None,
    on_incomplete: str = "fail",
    audit: bool = True,
    save_csv: bool = False,
    csv_folder: str | None = None,
) -> ReportResult:
    """Scope, label and audit already selected claim rows. A saved report has
    its unresolved codes beside it, in ``<report>_unresolved_codes``."""
    prov_col, estab_col = PROVIDER_COLUMNS[family]
    check_snapshots(tables, required_versions(selected, family), on_incomplete)
    scoped = scope_filter(selected, prov_col, estab_col, municipalities, establishments)
    report = enrich(family, scoped, tables).select(*REPORT_COLUMNS[family])
    unresolved = unresolved_codes(scoped, family, tables)
    if audit:
        codes = unresolved.orderBy("role", "code").collect()
        if codes:
            log.warning(
                "%s report: %d procedure codes without a label (probably revoked): %s",
                family,
                len(codes),
                ", ".join(f"{r['role']}:{r['code']}" for r in codes),
            )
    path = None
    if save_csv:
        if csv_folder is None:
            raise ValueError("save_csv needs csv_folder")
        path = f"{csv_folder.rstrip('/')}/{CSV_NAMES[family]}"
        write_report_csv(report, family, path)
        unresolved.write.option("header", True).csv(f"{path}_unresolved_codes")
    return ReportResult(report=report, unresolved=unresolved, csv_path=path)


def report(
    family: str,
    facts: DataFrame,
    tables: LabelTables,
    states: str | Iterable[str] | None,
    start: str,
    end: str,
    municipalities: str | Iterable[str] | None = None,
    establishments: str | Iterable[str] | None = None,
    listing: DataFrame | None = None,
    on_incomplete: str = "fail",
    audit: bool = True,
    save_csv: bool = False,
    csv_folder: str | None = None,
) -> ReportResult:
    """The family's report for states and an inclusive month range of the
    file names. Rows with earlier service months stay and are labelled from
    their own month. Months of the range without a listed file are reported
    (logged, returned and, for a saved report, written to
    ``<report>_missing_months``), and the run goes on."""
    gaps = None
    if listing is not None:
        gaps = missing_months(listing, family, states, start, end)
        found = [r["ym"] for r in gaps.orderBy("ym").collect()]
        if found:
            log.warning("%s: no file listed for months %s", family, ", ".join(found))
    selected = select_claims(facts, family, states, start, end)
    result = build_report(
        family, selected, tables, municipalities, establishments, on_incomplete, audit, save_csv, csv_folder
    )
    result.missing_months = gaps
    if gaps is not None and result.csv_path is not None:
        gaps.write.option("header", True).csv(f"{result.csv_path}_missing_months")
    return result


def report_files(
    family: str,
    facts: DataFrame,
    tables: LabelTables,
    states: str | Iterable[str] | None,
    municipalities: str | Iterable[str] | None = None,
    establishments: str | Iterable[str] | None = None,
    on_incomplete: str = "fail",
    audit: bool = True,
    save_csv: bool = False,
    csv_folder: str | None = None,
) -> ReportResult:
    """The family's report over every file present for the states, with no
    month range and no gap check."""
    selected = select_claim_files(facts, family, states)
    return build_report(
        family, selected, tables, municipalities, establishments, on_incomplete, audit, save_csv, csv_folder
    )


def family_file_pattern(family: str, states: str | Iterable[str] | None) -> str:
    """Case-insensitive pattern of the family's file names for the states
    (``None`` = any state): ``<family><UF><yyMM>[letters].dbc``."""
    wanted = _states(states)
    state = "[a-z]{2}" if wanted is None else "(" + "|".join(wanted) + ")"
    return f"(?i)^{family}{state}[0-9]{{4}}[a-z]*\\.dbc\\z"


def report_folder(
    family: str,
    spark,
    path: str,
    tables: LabelTables,
    states: str | Iterable[str] | None,
    municipalities: str | Iterable[str] | None = None,
    establishments: str | Iterable[str] | None = None,
    on_incomplete: str = "fail",
    audit: bool = True,
    save_csv: bool = False,
    csv_folder: str | None = None,
    staging: str | None = None,
) -> ReportResult:
    """The family's report over the raw ``.dbc`` files under ``path`` for the
    states, with no month range.

    Files are chosen by name before any is read, decoded once and landed in
    a staging table partitioned by state and month (``staging``, by default
    a fresh folder under the checkpoint folder); the report then reads the
    staged rows. The staged table cuts the decoding out of the lineage, so
    the audits and the report never decode a file twice and a lost executor
    costs a re-read of Parquet, not a re-decode."""
    from ..session import run_folder
    from ..sources.dbc import scan_dbc
    from ..sources.landing import land_claims

    raw = scan_dbc(spark, path, name_pattern=family_file_pattern(family, states))
    target = staging or f"{run_folder(spark, 'staged_' + family.lower())}/table"
    if not raw.columns[1:]:
        # No file: an empty table of the family's columns gives the report
        # its full schema.
        names = ["source_file", *REQUIRED_COLUMNS[family]]
        staged = spark.createDataFrame([], ", ".join(f"{n} string" for n in names))
    else:
        staged = land_claims(raw, family, target, states=states)
    return report_files(
        family, staged, tables, states, municipalities, establishments, on_incomplete, audit, save_csv, csv_folder
    )
