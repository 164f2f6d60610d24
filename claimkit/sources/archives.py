"""Monthly code-table archives (``TabelaUnificada_<yyyyMM>_v<stamp>.zip``)
read straight from storage into the line table the snapshot operators use,
either as ZIP files or already unpacked into one folder per archive.

Each archive is opened in one task (``binaryFile`` source, then
``mapInArrow`` with the standard ``zipfile`` module); every line of every
member becomes one row ``archive, member, line_no, line`` with the raw
bytes, line breaks removed but a carriage return kept, so decoding and
trimming stay with the snapshot operators exactly as for the stored table.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

LINE_SCHEMA = "archive string, member string, line_no int, line binary"
BATCH_ROWS = 50_000

_ARROW_SCHEMA = pa.schema(
    [("archive", pa.string()), ("member", pa.string()), ("line_no", pa.int32()), ("line", pa.binary())]
)


def archive_lines(name: str, content: bytes) -> Iterator[tuple[str, str, int, bytes]]:
    """``(archive, member, line_no, line)`` for every line of every member
    of one ZIP archive; folders inside the archive are flattened to the
    member's file name."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        for info in z.infolist():
            if info.is_dir():
                continue
            yield from file_lines(name, info.filename.rsplit("/", 1)[-1], z.read(info))


def _lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths, contents = batch.column("path"), batch.column("content")
        for i in range(batch.num_rows):
            path, content = paths[i].as_py(), contents[i].as_py()
            chunk: list[tuple] = []
            for row in archive_lines(path.rsplit("/", 1)[-1], content):
                chunk.append(row)
                if len(chunk) == BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist([dict(zip(_ARROW_SCHEMA.names, r)) for r in chunk], _ARROW_SCHEMA)
                    chunk = []
            if chunk:
                yield pa.RecordBatch.from_pylist([dict(zip(_ARROW_SCHEMA.names, r)) for r in chunk], _ARROW_SCHEMA)


def archive_table_lines(files: DataFrame) -> DataFrame:
    """The lines of ZIP archives held in a table (``path``, ``content``)."""
    return files.select("path", "content").mapInArrow(_lines, LINE_SCHEMA)


def read_snapshot_archives(spark: SparkSession, path: str) -> DataFrame:
    """The lines of every ``.zip`` archive under ``path`` (any depth)."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.[zZ][iI][pP]")
        .load(path)
    )
    return archive_table_lines(files)


def file_lines(archive: str, member: str, content: bytes) -> Iterator[tuple[str, str, int, bytes]]:
    """``(archive, member, line_no, line)`` for every line of one file."""
    lines = content.split(b"\n")
    if lines and lines[-1] == b"":
        lines.pop()
    for i, line in enumerate(lines, start=1):
        yield archive, member, i, line


def _folder_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths, contents = batch.column("path"), batch.column("content")
        for i in range(batch.num_rows):
            path, content = paths[i].as_py(), contents[i].as_py()
            parts = path.rstrip("/").split("/")
            chunk = [dict(zip(_ARROW_SCHEMA.names, r)) for r in file_lines(parts[-2], parts[-1], content)]
            for at in range(0, len(chunk), BATCH_ROWS):
                yield pa.RecordBatch.from_pylist(chunk[at:at + BATCH_ROWS], _ARROW_SCHEMA)


def read_unpacked_archives(spark: SparkSession, path: str) -> DataFrame:
    """The lines of archives unpacked into folders under ``path``: each
    ``.txt`` file is a member, and the folder holding it names the archive
    (``.../TabelaUnificada_202201_v2201191116.zip/tb_grupo.txt`` or the same
    without ``.zip``). Files are read as bytes, so Latin-1 text is decoded
    later exactly as for the stored table."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.[tT][xX][tT]")
        .load(path)
        .select("path", "content")
    )
    return files.mapInArrow(_folder_lines, LINE_SCHEMA)
