"""Dimension builders: the lookup tables claims are labelled from.

Versioned dimensions (procedure, diagnosis, occupation) come from the
monthly code-table snapshots and are keyed by ``(version, code)``; the
municipality and establishment dimensions are current-state tables keyed by
code alone. All of them are small next to the claims and grow with the
number of codes, not with the number of claims.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cleaning import rtrim_white_space, trim_white_space
from ..functions.codes import code_label
from ..functions.enums import complexity, subfunding
from ..operators.dedup import first_per_key
from ..sources.catalog import file_catalog
from ..sources.snapshots import SnapshotCatalog, scan_fixed_width
from ..specs import STATE_COUNT, STATES

log = logging.getLogger(__name__)

PROCEDURE_DIM_COLUMNS = (
    "version", "procedure_code", "procedure_label", "procedure_group", "procedure_subgroup",
    "procedure_form", "procedure_complexity", "procedure_funding", "procedure_subfunding",
)


# Folder of the listing in which the registry files are published.
REGISTRY_DIRECTORY = "cnes/st"


class IncompleteRegistryError(RuntimeError):
    """The latest registry month lacks files from some states."""


def _trimmed(df: DataFrame, *names: str) -> list:
    return [
        trim_white_space(F.col(n)).alias(n) if n in df.columns else F.lit(None).cast("string").alias(n)
        for n in names
    ]


def code_table(
    lines: DataFrame,
    table: str,
    *fields: str,
    catalog: SnapshotCatalog | None = None,
    months: list[str] | None = None,
) -> DataFrame:
    """``version`` plus the named fields of one code table, trimmed; a field
    missing from every month's layout is NULL."""
    raw = scan_fixed_width(lines, table, months, catalog)
    return raw.select("version", *_trimmed(raw, *fields))


def dim_procedure(lines: DataFrame, catalog: SnapshotCatalog | None = None) -> DataFrame:
    """One row per ``(version, procedure_code)`` with the seven report labels.

    Only months whose archive holds all sixteen members count. The group,
    subgroup and form are found by the code's segments 1-2, 3-4 and 5-6 in the
    same month and labelled with its prefixes of 2, 4 and 6 characters;
    funding and rubric by their codes in the same month (a blank rubric
    matches nothing). Labels are ``code-name`` and NULL when either is
    missing.
    """
    cat = catalog if catalog is not None else SnapshotCatalog.build(lines)
    months = cat.complete_versions()
    if not months:
        raise ValueError("no snapshot month holds all sixteen code-table members")

    def table(name: str, *fields: str) -> DataFrame:
        return code_table(lines, name, *fields, catalog=cat, months=months)

    proc = table(
        "tb_procedimento",
        "CO_PROCEDIMENTO", "NO_PROCEDIMENTO", "TP_COMPLEXIDADE", "CO_FINANCIAMENTO", "CO_RUBRICA",
    )
    group = table("tb_grupo", "CO_GRUPO", "NO_GRUPO")
    subgroup = table("tb_sub_grupo", "CO_GRUPO", "CO_SUB_GRUPO", "NO_SUB_GRUPO")
    form = table(
        "tb_forma_organizacao",
        "CO_GRUPO", "CO_SUB_GRUPO", "CO_FORMA_ORGANIZACAO", "NO_FORMA_ORGANIZACAO",
    )
    funding = table("tb_financiamento", "CO_FINANCIAMENTO", "NO_FINANCIAMENTO")
    rubric = table("tb_rubrica", "CO_RUBRICA", "NO_RUBRICA").filter(F.col("CO_RUBRICA") != "")

    code = F.col("CO_PROCEDIMENTO")
    p = proc.select(
        "version",
        code.alias("procedure_code"),
        "NO_PROCEDIMENTO",
        "TP_COMPLEXIDADE",
        "CO_FINANCIAMENTO",
        "CO_RUBRICA",
        F.substring(code, 1, 2).alias("g"),
        F.substring(code, 3, 2).alias("s"),
        F.substring(code, 5, 2).alias("f"),
    )
    p = (
        p.join(group.withColumnRenamed("CO_GRUPO", "g"), ["version", "g"], "left")
        .join(subgroup.withColumnsRenamed({"CO_GRUPO": "g", "CO_SUB_GRUPO": "s"}), ["version", "g", "s"], "left")
        .join(
            form.withColumnsRenamed({"CO_GRUPO": "g", "CO_SUB_GRUPO": "s", "CO_FORMA_ORGANIZACAO": "f"}),
            ["version", "g", "s", "f"],
            "left",
        )
        .join(funding, ["version", "CO_FINANCIAMENTO"], "left")
        .join(rubric, ["version", "CO_RUBRICA"], "left")
    )
    pc = F.col("procedure_code")
    return p.select(
        "version",
        "procedure_code",
        code_label(pc, "NO_PROCEDIMENTO").alias("procedure_label"),
        code_label(F.substring(pc, 1, 2), "NO_GRUPO").alias("procedure_group"),
        code_label(F.substring(pc, 1, 4), "NO_SUB_GRUPO").alias("procedure_subgroup"),
        code_label(F.substring(pc, 1, 6), "NO_FORMA_ORGANIZACAO").alias("procedure_form"),
        complexity("TP_COMPLEXIDADE").alias("procedure_complexity"),
        code_label("CO_FINANCIAMENTO", "NO_FINANCIAMENTO").alias("procedure_funding"),
        subfunding(code_label("CO_RUBRICA", "NO_RUBRICA"), "CO_FINANCIAMENTO").alias("procedure_subfunding"),
    )


def dim_diagnosis(lines: DataFrame, catalog: SnapshotCatalog | None = None) -> DataFrame:
    """One row per ``(version, code)`` of the diagnosis table: the code is
    trimmed on both sides, so 3-character codes match claims written without
    padding; the label is ``code-name``."""
    cid = code_table(lines, "tb_cid", "CO_CID", "NO_CID", catalog=catalog)
    return cid.select(
        "version", F.col("CO_CID").alias("code"), code_label("CO_CID", "NO_CID").alias("label")
    )


def dim_occupation(lines: DataFrame, catalog: SnapshotCatalog | None = None) -> DataFrame:
    """One row per ``(version, code)`` of the occupation table, with the bare
    name and the ``code-name`` label."""
    cbo = code_table(lines, "tb_ocupacao", "CO_OCUPACAO", "NO_OCUPACAO", catalog=catalog)
    return cbo.select(
        "version",
        F.col("CO_OCUPACAO").alias("code"),
        F.col("NO_OCUPACAO").alias("name"),
        code_label("CO_OCUPACAO", "NO_OCUPACAO").alias("label"),
    )


def dim_municipality(municipalities: DataFrame) -> DataFrame:
    """Flatten the nested municipality records: the 6-character code used
    in claims, the municipality's name and its micro-region, meso-region,
    state and region names. A NULL parent record gives NULL below it."""
    micro = F.col("microrregiao")
    meso = micro.getField("mesorregiao")
    uf = meso.getField("UF")
    return municipalities.select(
        F.substring(F.col("id").cast("string"), 1, 6).alias("id_municipio"),
        F.col("nome").alias("nome_municipio"),
        micro.getField("nome").alias("nome_microrregiao"),
        meso.getField("nome").alias("nome_mesorregiao"),
        uf.getField("id").cast("bigint").alias("id_estado"),
        uf.getField("nome").alias("nome_estado"),
        uf.getField("regiao").getField("nome").alias("nome_regiao"),
    )


def registry_files(listing: DataFrame) -> DataFrame:
    """``ym, state`` of the published registry files, whether or not they hold rows."""
    files = file_catalog(listing, directory=REGISTRY_DIRECTORY, types=["ST"])
    return files.select(F.date_format("publication_date", "yyyyMM").alias("ym"), "state").distinct()


def registry_completeness(listing: DataFrame, expected: int = STATE_COUNT) -> DataFrame:
    """``ym, n, complete``: number of distinct states with a published registry file
    per month and whether it equals ``expected``."""
    counts = registry_files(listing).groupBy("ym").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("complete", F.col("n") == F.lit(expected))


def check_registry(
    month: str | None, listing: DataFrame | None, expected: int | None = STATE_COUNT, on_incomplete: str = "fail"
) -> None:
    """Unless files of ``expected`` states are published for the month, raise
    ``IncompleteRegistryError`` (``on_incomplete='fail'``) or log a warning
    (``'warn'``); both name the states without a file. ``expected=None`` checks
    nothing."""
    if month is None or expected is None:
        return
    if listing is None:
        raise ValueError("the registry can only be checked against a listing of published files")
    found = {r["state"] for r in registry_files(listing).filter(F.col("ym") == month).collect()}
    if len(found) == expected:
        return
    absent = ", ".join(state for state in STATES if state not in found)
    message = f"registry month {month} has files from {len(found)} states, expected {expected}; without a file: {absent}"
    if on_incomplete == "fail":
        raise IncompleteRegistryError(message)
    log.warning("%s; their establishments get no label", message)


def dim_establishment(
    registry: DataFrame,
    names: DataFrame,
    listing: DataFrame | None = None,
    expected_states: int | None = STATE_COUNT,
    on_incomplete: str = "fail",
) -> DataFrame:
    """Establishments of the latest registry month with their trade-name
    label ``CNES-FANTASIA`` (NULL without a trade name). One row per CNES:
    where an establishment has several names the smallest wins, NULLs last.
    Claims of any month get the current label. ``listing`` must show files of
    ``expected_states`` states for the month (see ``check_registry``)."""
    month = registry.agg(F.max("COMPETEN")).first()[0]
    check_registry(month, listing, expected_states, on_incomplete)
    current = (
        registry.filter(F.col("COMPETEN") == month)
        .select("CNES")
        .distinct()
    )
    best_name = first_per_key(names.select("CNES", "FANTASIA"), ["CNES"], ["FANTASIA"])
    return current.join(best_name, "CNES", "left").select(
        "CNES",
        "FANTASIA",
        F.lit(month).cast("string").alias("COMPETEN"),
        code_label("CNES", rtrim_white_space("FANTASIA")).alias("establishment"),
    )


def procedure_label_history(dim: DataFrame) -> DataFrame:
    """When each procedure's labels changed: one row per run of consecutive
    snapshot months (consecutive in the list of months the dimension holds)
    in which the code kept all seven labels, with the run's first and last
    month. A code that is renamed, regrouped or refunded starts a new run;
    one that disappears and returns starts a new run on its return.

    The months are ranked once (a few dozen rows, broadcast); the runs are
    found per code with a window partitioned by code, so no single task
    sees more than one code's history."""
    labels = [c for c in PROCEDURE_DIM_COLUMNS if c not in ("version", "procedure_code")]
    months = dim.select("version").distinct().withColumn("_rank", F.dense_rank().over(Window.orderBy("version")))
    ranked = dim.join(F.broadcast(months), "version").withColumn("_labels", F.struct(*labels))
    w = Window.partitionBy("procedure_code").orderBy("_rank")
    runs = ranked.withColumn(
        "_new",
        (
            F.lag("_rank").over(w).isNull()
            | (F.col("_rank") != F.lag("_rank").over(w) + 1)
            | ~F.col("_labels").eqNullSafe(F.lag("_labels").over(w))
        ).cast("int"),
    ).withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    out = runs.groupBy("procedure_code", "_run").agg(
        F.min("version").alias("first_version"),
        F.max("version").alias("last_version"),
        F.min("_labels").alias("_labels"),
    )
    return out.select("procedure_code", "first_version", "last_version", *[F.col(f"_labels.{c}").alias(c) for c in labels])
