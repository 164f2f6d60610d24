"""Monthly code-table snapshots: raw archive lines to typed text columns.

The input is one row per line of each member file of each monthly archive
(``archive, member, line_no, line``), with ``line`` holding the raw
Latin-1 bytes. A snapshot month (the *version*) is characters 17-22 of the
archive name (``TabelaUnificada_<yyyyMM>_v<stamp>.zip``); when a month was
published more than once, only the greatest archive name counts.

Two small pieces of metadata are brought to the driver once per run
(``SnapshotCatalog``): the archive and member listing (one entry per member
file) and the parsed layouts (a few dozen field positions per table and
month). Both are independent of the number of claims. Decoding, slicing and
trimming run as column expressions on the executors, and the archive and
member filters are pushed into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.cleaning import TRAILING_WHITE_SPACE, trim_white_space
from ..specs import SNAPSHOT_MEMBERS, SNAPSHOT_TABLES

ENCODING = "ISO-8859-1"

Layout = list[tuple[str, str, int, int]]


def archive_version(archive: Column | str) -> Column:
    """Snapshot month of an archive name: characters 17-22."""
    archive = F.col(archive) if isinstance(archive, str) else archive
    return F.substring(archive, 17, 6)


def decode_line(line: Column | str, encoding: str = ENCODING) -> Column:
    """Bytes to text in the archive's encoding, dropping one trailing CR."""
    line = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(F.decode(line, encoding), r"\r\z", "")


def layout_fields(line: Column | str, encoding: str = ENCODING) -> list[Column]:
    """The five comma-separated fields of a layout line, white space trimmed:
    ``column_name, size, start, end, type``."""
    parts = F.split(decode_line(line, encoding), ",")

    def part(i: int) -> Column:
        return trim_white_space(F.get(parts, i))

    return [
        part(0).alias("column_name"),
        part(1).try_cast("int").alias("size"),
        part(2).try_cast("int").alias("start"),
        part(3).try_cast("int").alias("end"),
        part(4).alias("type"),
    ]


def _is_field_line() -> Column:
    """Not blank and not the header (first word ``Coluna``)."""
    return (F.col("column_name") != "") & (F.lower(F.col("column_name")) != "coluna")


@dataclass
class SnapshotCatalog:
    """Counted archives, their members and their layouts.

    ``archives``: version -> counted archive name. ``members``: archive ->
    member names. ``layouts``: table -> ``[(version, column, start, end)]``
    in month and position order.
    """

    archives: dict[str, str]
    members: dict[str, set[str]]
    layouts: dict[str, Layout] = field(default_factory=dict)
    encoding: str = ENCODING

    @classmethod
    def build(cls, lines: DataFrame, encoding: str = ENCODING) -> SnapshotCatalog:
        """Two small jobs: the archive/member listing and the layout lines."""
        members: dict[str, set[str]] = {}
        for r in lines.select("archive", "member").distinct().collect():
            members.setdefault(r["archive"], set()).add(r["member"])
        archives: dict[str, str] = {}
        for name in members:
            version = name[16:22]
            if version not in archives or name > archives[version]:
                archives[version] = name
        layouts: dict[str, Layout] = {}
        if archives:
            rows = (
                lines.filter(
                    F.col("member").endswith("_layout.txt") & F.col("archive").isin(sorted(archives.values()))
                )
                .select(
                    archive_version("archive").alias("version"),
                    F.regexp_replace("member", r"_layout\.txt$", "").alias("table"),
                    *layout_fields("line", encoding),
                )
                .filter(_is_field_line() & F.col("start").isNotNull() & F.col("end").isNotNull())
                .collect()
            )
            seen = set()
            for r in sorted(rows, key=lambda r: (r["table"], r["version"], r["start"], r["column_name"])):
                item = (r["version"], r["column_name"], r["start"], r["end"])
                if (r["table"], *item) not in seen:
                    seen.add((r["table"], *item))
                    layouts.setdefault(r["table"], []).append(item)
        return cls(archives=archives, members=members, layouts=layouts, encoding=encoding)

    def versions(self, months: Iterable[str] | None = None) -> list[str]:
        wanted = None if months is None else set(months)
        return sorted(v for v in self.archives if wanted is None or v in wanted)

    def complete_versions(self) -> list[str]:
        """Months whose counted archive holds all sixteen members."""
        required = set(SNAPSHOT_MEMBERS)
        return sorted(v for v, a in self.archives.items() if required <= self.members.get(a, set()))

    def layout(self, table: str, months: Iterable[str] | None = None) -> Layout:
        wanted = None if months is None else set(months)
        return [row for row in self.layouts.get(table, []) if wanted is None or row[0] in wanted]

    def counted_lines(self, lines: DataFrame, member: str, months: Iterable[str] | None = None) -> DataFrame:
        """Lines of one member from the counted archives, with ``version``.
        Both filters reach the Parquet scan."""
        names = [self.archives[v] for v in self.versions(months)]
        return lines.filter((F.col("member") == member) & F.col("archive").isin(names)).withColumn(
            "version", archive_version("archive")
        )


def _catalog(lines: DataFrame, catalog: SnapshotCatalog | None, encoding: str) -> SnapshotCatalog:
    return catalog if catalog is not None else SnapshotCatalog.build(lines, encoding)


def counted_archives(lines: DataFrame, months: Iterable[str] | None = None) -> DataFrame:
    """``version, archive``: the greatest archive name of each month, as a
    distributed aggregate."""
    archives = lines.select("archive").distinct().withColumn("version", archive_version("archive"))
    if months is not None:
        archives = archives.filter(F.col("version").isin(list(months)))
    return archives.groupBy("version").agg(F.max("archive").alias("archive"))


def scan_snapshot_lines(
    lines: DataFrame,
    member: str,
    months: Iterable[str] | None = None,
    catalog: SnapshotCatalog | None = None,
    encoding: str = ENCODING,
) -> DataFrame:
    """Decoded lines of one member file, from the counted archive of each
    selected month: ``version, archive, line_no, text``."""
    cat = _catalog(lines, catalog, encoding)
    return cat.counted_lines(lines, member, months).select(
        "version",
        "archive",
        F.col("line_no").cast("int").alias("line_no"),
        decode_line("line", cat.encoding).alias("text"),
    )


def scan_layout(
    lines: DataFrame,
    tables: Iterable[str] | None = None,
    catalog: SnapshotCatalog | None = None,
    encoding: str = ENCODING,
) -> DataFrame:
    """Field descriptions of each layout member of each counted archive:
    ``version, table, column_name, size, start, end, type`` with 1-based,
    inclusive positions. The header line and blank lines are skipped."""
    cat = _catalog(lines, catalog, encoding)
    layout_lines = lines.filter(
        F.col("member").endswith("_layout.txt") & F.col("archive").isin(sorted(cat.archives.values()))
    )
    if tables is not None:
        layout_lines = layout_lines.filter(F.col("member").isin([f"{t}_layout.txt" for t in tables]))
    return layout_lines.select(
        archive_version("archive").alias("version"),
        F.regexp_replace("member", r"_layout\.txt$", "").alias("table"),
        *layout_fields("line", cat.encoding),
    ).filter(_is_field_line())


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def fixed_width_columns(layout: Sequence[tuple[str, str, int, int]], text: str = "text") -> dict[str, Column]:
    """One expression per field name: the slice of ``text`` that the row's
    own month's layout gives it, right-trimmed; NULL in months whose layout
    lacks the field. Months sharing positions share one branch.

    Each expression is written as one SQL ``CASE`` so that a layout with many
    months costs one parse instead of one remote call per month.
    """
    # Columns follow the position each field has in the latest month that has it.
    latest: dict[str, tuple[str, int]] = {}
    for version, name, start, _end in layout:
        latest[name] = (version, start)
    names = sorted(latest, key=lambda n: (-int(latest[n][0]), latest[n][1], n))
    trailing = _sql_text(TRAILING_WHITE_SPACE)
    out = {}
    for name in names:
        by_span: dict[tuple[int, int], list[str]] = {}
        for version, n, start, end in layout:
            if n == name:
                by_span.setdefault((start, end), []).append(version)
        branches = [
            f"WHEN version IN ({', '.join(_sql_text(v) for v in versions)}) "
            f"THEN regexp_replace(substring({text}, {start}, {max(end - start + 1, 0)}), {trailing}, '')"
            for (start, end), versions in sorted(by_span.items())
        ]
        out[name] = F.expr("CASE " + " ".join(branches) + " END")
    return out


def scan_fixed_width(
    lines: DataFrame,
    table: str,
    months: Iterable[str] | None = None,
    catalog: SnapshotCatalog | None = None,
    encoding: str = ENCODING,
    keep_line_no: bool = False,
) -> DataFrame:
    """Slice one code table into columns using each month's own layout.

    Output: ``version`` plus one string column per field name seen in any
    month's layout (NULL where a month's layout lacks it); characters beyond
    the end of a line are empty. Months without a layout member give no rows.
    Raises ``ValueError`` when the table has no layout in any month.
    """
    if table not in SNAPSHOT_TABLES:
        raise ValueError(f"unknown code table {table!r}; expected one of {SNAPSHOT_TABLES}")
    cat = _catalog(lines, catalog, encoding)
    layout = cat.layout(table, months)
    if not layout:
        raise ValueError(f"code table {table!r} has no layout in any selected month")
    versions = sorted({row[0] for row in layout})
    data = scan_snapshot_lines(lines, f"{table}.txt", versions, cat)
    cols = fixed_width_columns(layout, "text")
    extra = ["line_no"] if keep_line_no else []
    return data.select("version", *extra, *[expr.alias(name) for name, expr in cols.items()])


def snapshot_completeness(lines: DataFrame, months: Iterable[str] | None = None) -> DataFrame:
    """``version, member``: required members missing from each month's
    counted archive; a requested month with no archive at all gives one row
    with a NULL member. Empty when everything is present. Runs as a
    distributed anti join, so it also serves listings of any size."""
    counted = counted_archives(lines, months)
    present = lines.filter(F.col("member").isin(list(SNAPSHOT_MEMBERS))).select("archive", "member").distinct()
    required = counted.select(
        "version", "archive", F.explode(F.array(*[F.lit(m) for m in SNAPSHOT_MEMBERS])).alias("member")
    )
    missing = required.join(present, ["archive", "member"], "left_anti").select("version", "member")
    if months is None:
        return missing
    asked = lines.sparkSession.createDataFrame([(m,) for m in sorted(set(months))], "version string")
    absent = asked.join(counted, "version", "left_anti").select(
        "version", F.lit(None).cast("string").alias("member")
    )
    return missing.unionByName(absent)


class IncompleteSnapshotError(RuntimeError):
    """A snapshot month needed by a run lacks code-table members."""


def require_complete(lines: DataFrame, months: Iterable[str] | None = None) -> None:
    """Raise ``IncompleteSnapshotError`` when any selected month misses a
    member (or has no archive at all)."""
    gaps = snapshot_completeness(lines, months).orderBy("version", "member").collect()
    if gaps:
        listed = ", ".join(f"{r['version']}:{r['member'] or '<no archive>'}" for r in gaps)
        raise IncompleteSnapshotError(f"incomplete code-table snapshots: {listed}")
