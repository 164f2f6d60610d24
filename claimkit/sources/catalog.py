"""File catalog: which claim, registry and snapshot files exist, and gaps.

A listing row names one published file (``directory, file_name, size_bytes,
modified``). Names are parsed with one anchored, case-insensitive pattern;
unparseable names and impossible months drop out. The listing grows with the
number of published files, not with the claims, but every operator here is
still a distributed plan: no listing is iterated on the driver.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# <type: 2 letters><state: 2 letters><yyMM><optional part letters>.dbc
FILE_NAME_PATTERN = r"(?i)^([a-z]{2})([a-z]{2})([0-9]{2})([0-9]{2})([a-z]*)\.dbc\z"
# The same with at most one part letter, as claim files are named.
CLAIM_FILE_PATTERN = r"(?i)^([a-z]{2})([a-z]{2})([0-9]{2})([0-9]{2})([a-z]?)\.dbc\z"
SNAPSHOT_FILE_PATTERN = r"^TabelaUnificada_[0-9]{6}_.*\.zip\z"


def folder_listing(spark: SparkSession, path: str, directory: str | None = None) -> DataFrame:
    """The listing of every file under ``path`` in the shape the catalog
    reads (``directory, file_name, size_bytes, modified``), taken from the
    file source's metadata: the content column is pruned, so no file is
    read. ``directory`` names the folder in the result (default: the
    folder holding each file)."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "length", "modificationTime")
    )
    parent = F.regexp_extract("path", r"([^/]*)/[^/]*$", 1)
    return files.select(
        (F.lit(directory) if directory is not None else parent).alias("directory"),
        F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified"),
    )


def _list(values: str | Iterable[str] | None) -> list[str] | None:
    if values is None:
        return None
    return [values] if isinstance(values, str) else list(values)


def _name(name: Column | str) -> Column:
    return F.col(name) if isinstance(name, str) else name


def file_month(name: Column | str, pattern: str = FILE_NAME_PATTERN) -> Column:
    """yyyyMM of a claim or registry file name (century 20), NULL when the
    name does not parse or the month is not 01-12. One regular-expression
    test per row; the parts of a matching name sit at fixed positions."""
    name = _name(name)
    month = F.substring(name, 7, 2)
    return F.when(
        name.rlike(pattern) & (month >= "01") & (month <= "12"),
        F.concat(F.lit("20"), F.substring(name, 5, 4)),
    )


def file_type(name: Column | str, pattern: str = FILE_NAME_PATTERN) -> Column:
    name = _name(name)
    return F.when(name.rlike(pattern), F.upper(F.substring(name, 1, 2)))


def file_state(name: Column | str, pattern: str = FILE_NAME_PATTERN) -> Column:
    name = _name(name)
    return F.when(name.rlike(pattern), F.upper(F.substring(name, 3, 2)))


def month_start(ym: str | Column) -> Column:
    """First day of a yyyyMM month."""
    ym = F.lit(ym) if isinstance(ym, str) else ym
    return F.make_date(F.substring(ym, 1, 4).cast("int"), F.substring(ym, 5, 2).cast("int"), F.lit(1))


def file_catalog(
    listing: DataFrame,
    directory: str | None = None,
    types: str | Iterable[str] | None = None,
    states: str | Iterable[str] | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Parsed, filtered listing: ``directory, file_name, file_type, state,
    publication_date``, one row per distinct (directory, file_name)."""
    df = listing
    if directory is not None:
        df = df.filter(F.col("directory") == directory)
    ym = file_month("file_name")
    df = df.select(
        "directory",
        "file_name",
        file_type("file_name").alias("file_type"),
        file_state("file_name").alias("state"),
        ym.alias("_ym"),
    ).filter(F.col("_ym").isNotNull())
    type_list, state_list = _list(types), _list(states)
    if type_list is not None:
        df = df.filter(F.col("file_type").isin([t.upper() for t in type_list]))
    if state_list is not None:
        df = df.filter(F.col("state").isin([s.strip().upper() for s in state_list]))
    if start is not None:
        df = df.filter(F.col("_ym") >= start)
    if end is not None:
        df = df.filter(F.col("_ym") <= end)
    return (
        df.select("directory", "file_name", "file_type", "state", month_start(F.col("_ym")).alias("publication_date"))
        .dropDuplicates(["directory", "file_name"])
    )


def month_sequence(start: str, end: str) -> Column:
    """Array of the first days of every month from ``start`` to ``end``."""
    return F.sequence(month_start(start), month_start(end), F.expr("INTERVAL 1 MONTH"))


def month_range(spark_df: DataFrame, start: str, end: str) -> DataFrame:
    """``ym`` for every month from ``start`` to ``end`` inclusive, built on
    the executors from one seed row of ``spark_df``'s session."""
    spark = spark_df.sparkSession
    months = spark.range(1).select(F.explode(month_sequence(start, end)).alias("d"))
    return months.select(F.date_format("d", "yyyyMM").alias("ym"))


def missing_months(
    listing: DataFrame,
    file_type: str,
    states: str | Iterable[str] | None,
    start: str,
    end: str,
    by_state: bool = False,
) -> DataFrame:
    """``state, ym``: months of the inclusive range with no file of the type.

    By default the requested states are pooled: a month is present when any
    of them has a file, and ``state`` is NULL. With ``by_state`` every
    (state, month) without a file is reported.
    """
    files = file_catalog(listing, types=[file_type], states=states, start=start, end=end).select(
        "state", F.date_format("publication_date", "yyyyMM").alias("ym")
    )
    months = month_range(listing, start, end)
    if not by_state:
        return months.join(files.select("ym").distinct(), "ym", "left_anti").select(
            F.lit(None).cast("string").alias("state"), "ym"
        )
    state_list = _list(states)
    if state_list is None:
        wanted = files.select("state").distinct()
    else:
        wanted = listing.sparkSession.createDataFrame([(s.strip().upper(),) for s in state_list], "state string")
    grid = wanted.select("state", F.explode(month_sequence(start, end)).alias("d")).select(
        "state", F.date_format("d", "yyyyMM").alias("ym")
    )
    return grid.join(files.distinct(), ["state", "ym"], "left_anti").select("state", "ym")


def snapshot_files(listing: DataFrame) -> DataFrame:
    """``version, file_name`` of the snapshot archives in the listing,
    repeated listing rows counted once."""
    return (
        listing.filter((F.col("directory") == "sigtap") & F.col("file_name").rlike(SNAPSHOT_FILE_PATTERN))
        .select(F.substring("file_name", 17, 6).alias("version"), "file_name")
        .distinct()
    )


def select_versions(
    listing: DataFrame,
    newer: bool = True,
    months: Iterable[str] | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Snapshot files a run needs: the latest month (all its files) when
    ``newer`` and no list is given; else the listed months; else the months
    from ``start`` to ``end`` inclusive."""
    files = snapshot_files(listing)
    if newer and months is None:
        latest = files.agg(F.max("version").alias("version"))
        return files.join(latest, "version", "left_semi")
    if months is not None:
        return files.filter(F.col("version").isin(list(months)))
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("version") >= start)
    if end is not None:
        cond = cond & (F.col("version") <= end)
    return files.filter(cond)


def snapshot_sync_plan(
    listing: DataFrame,
    stored_versions: DataFrame,
    newer: bool = True,
    months: Iterable[str] | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """``version, action``: 'load' for wanted months not stored yet; 'stale'
    for stored months outside the wanted set, reported only when the wanted
    set is a range. Nothing is deleted."""
    wanted = select_versions(listing, newer, months, start, end).select("version").distinct()
    stored = stored_versions.select("version").distinct()
    plan = wanted.join(stored, "version", "left_anti").withColumn("action", F.lit("load"))
    if not (newer and months is None) and months is None:
        plan = plan.unionByName(stored.join(wanted, "version", "left_anti").withColumn("action", F.lit("stale")))
    return plan
