"""Staging raw claim and registry rows as partitioned Parquet.

Landing turns a flat table of decoded claim rows (each tagged with its file
name), or a folder of the raw ``.dbc`` files, into a table partitioned by
state and month, which every later report prunes at the scan. Rerunning a
landing replaces exactly the partitions it writes, so the landed table
equals one run. Registry rows are read the same two ways.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..specs import REGISTRY_TYPES, REQUIRED_COLUMNS
from .catalog import CLAIM_FILE_PATTERN, file_month, file_state, missing_months
from .sinks import read_partitioned, write_partitioned

log = logging.getLogger(__name__)


class MissingColumnsError(ValueError):
    """A claim table lacks columns its family needs."""


def require_columns(df: DataFrame, family: str) -> None:
    missing = [c for c in REQUIRED_COLUMNS[family] if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{family} rows lack required columns: {', '.join(missing)}")


def _states(states: str | Iterable[str] | None) -> list[str] | None:
    if states is None or states == "all":
        return None
    states = [states] if isinstance(states, str) else list(states)
    return [s.strip().upper() for s in states]


def tag_files(raw: DataFrame, family: str) -> DataFrame:
    """``uf, ym`` from each row's ``source_file`` when it names a file of the
    family (``<family><UF><yyMM>[part].dbc``, case-insensitive; century 20),
    else NULL; all other columns unchanged, as text."""
    name = F.col("source_file")
    ok = (F.upper(F.substring(name, 1, 2)) == family) & name.rlike(CLAIM_FILE_PATTERN)
    return raw.select(
        F.when(ok, file_state(name, CLAIM_FILE_PATTERN)).alias("uf"),
        F.when(ok, file_month(name, CLAIM_FILE_PATTERN)).alias("ym"),
        *raw.columns,
    )


def landable(raw: DataFrame, family: str, states=None, start: str | None = None, end: str | None = None) -> DataFrame:
    """Rows of the family's files for the states and inclusive month range,
    with ``uf`` and ``ym`` in front."""
    require_columns(raw, family)
    tagged = tag_files(raw, family).filter(F.col("ym").isNotNull())
    wanted = _states(states)
    if wanted is not None:
        tagged = tagged.filter(F.col("uf").isin(wanted))
    if start is not None:
        tagged = tagged.filter(F.col("ym") >= start)
    if end is not None:
        tagged = tagged.filter(F.col("ym") <= end)
    return tagged


def land_claims(
    raw: DataFrame,
    family: str,
    target: str,
    states: str | Iterable[str] | None = None,
    start: str | None = None,
    end: str | None = None,
    listing: DataFrame | None = None,
) -> DataFrame:
    """Write the family's rows to ``target`` partitioned by ``uf`` and ``ym``
    (dynamic overwrite) and return the landed table. Months of the range
    without a listed file are logged when a listing is given."""
    if listing is not None and start is not None and end is not None:
        gaps = [r["ym"] for r in missing_months(listing, family, _states(states), start, end).orderBy("ym").collect()]
        if gaps:
            log.warning("%s: no file listed for months %s", family, ", ".join(gaps))
    write_partitioned(landable(raw, family, states, start, end), target, ["uf", "ym"])
    return read_partitioned(raw.sparkSession, target, raw.schema, ["uf", "ym"])


def load_registry(
    registry: DataFrame,
    file_type: str = "ST",
    states: str | Iterable[str] | None = "all",
    newer: bool = True,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Registry rows of one file type for the latest month or an inclusive
    range, for ``'all'`` or listed states. The latest month is taken over all
    states before the state filter. Unknown types are an error."""
    kind = file_type.strip().upper()
    if kind not in REGISTRY_TYPES:
        raise ValueError(f"registry type must be one of {REGISTRY_TYPES}, not {file_type!r}")
    name = F.col("source_file")
    month = F.concat(F.lit("20"), F.substring(name, 5, 4))
    rows = registry.filter(F.upper(F.substring(name, 1, 2)) == kind).withColumn("_ym", month)
    if newer:
        latest = rows.agg(F.max("_ym").alias("_ym"))
        rows = rows.join(latest, "_ym", "left_semi")
    else:
        if start is not None:
            rows = rows.filter(F.col("_ym") >= start)
        if end is not None:
            rows = rows.filter(F.col("_ym") <= end)
    wanted = _states(states)
    if wanted is not None:
        rows = rows.filter(F.upper(F.substring(name, 3, 2)).isin(wanted))
    return rows.drop("_ym")


def union_by_name(*tables: DataFrame) -> DataFrame:
    """Stack tables by column name, keeping repeats; a column absent from a
    table is NULL for its rows."""
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    return out


def read_registry_files(
    spark,
    path: str,
    file_type: str = "ST",
    states: str | Iterable[str] | None = "all",
    newer: bool = True,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Registry rows straight from the ``.dbc`` files under ``path``
    (``<type><UF><yyMM>.dbc``): the files of one type for the latest month
    (chosen over all states, before the state filter) or an inclusive month
    range, for ``'all'`` or listed states. Files are chosen by name from the
    listing alone, then only those are decoded. Unknown types are an
    error."""
    from .dbc import list_dbc_files, scan_dbc

    kind = file_type.strip().upper()
    if kind not in REGISTRY_TYPES:
        raise ValueError(f"registry type must be one of {REGISTRY_TYPES}, not {file_type!r}")
    names = list_dbc_files(spark, path).select(F.regexp_extract("path", r"([^/]*)$", 1).alias("name"))
    of_type = names.filter(F.col("name").rlike(f"(?i)^{kind}[a-z]{{2}}[0-9]{{4}}\\.dbc$"))
    month = F.concat(F.lit("20"), F.substring("name", 5, 4))
    period = "[0-9]{4}"
    if newer:
        latest = of_type.agg(F.max(month).alias("ym")).first()["ym"]
        if latest is None:
            return scan_dbc(spark, path, name_pattern="(?!)")
        period = latest[2:]
    wanted = _states(states)
    state = "[a-z]{2}" if wanted is None else "(" + "|".join(wanted) + ")"
    rows = scan_dbc(spark, path, name_pattern=f"(?i)^{kind}{state}{period}\\.dbc$")
    if not newer:
        ym = F.concat(F.lit("20"), F.substring("source_file", 5, 4))
        if start is not None:
            rows = rows.filter(ym >= start)
        if end is not None:
            rows = rows.filter(ym <= end)
    return rows


def land_claim_files(
    spark,
    path: str,
    family: str,
    target: str,
    states: str | Iterable[str] | None = None,
    start: str | None = None,
    end: str | None = None,
    listing: DataFrame | None = None,
) -> DataFrame:
    """Land the family's ``.dbc`` files under ``path`` for the states and
    inclusive month range: files are chosen by name before any is read,
    decoded once, and written as ``land_claims`` writes them."""
    from .dbc import scan_dbc

    wanted = _states(states)
    state = "[a-z]{2}" if wanted is None else "(" + "|".join(wanted) + ")"
    raw = scan_dbc(spark, path, name_pattern=f"(?i)^{family}{state}[0-9]{{4}}[a-z]?\\.dbc$")
    if not raw.columns[1:]:
        names = ["source_file", *REQUIRED_COLUMNS[family]]
        raw = spark.createDataFrame([], ", ".join(f"{n} string" for n in names))
    return land_claims(raw, family, target, states, start, end, listing)
