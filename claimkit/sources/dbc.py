"""Compressed dBase claim files (``.dbc``) read as one distributed table.

A ``.dbc`` file is a dBase table whose header is stored as it is (its
length is the little-endian 16-bit number at byte 8), followed by four
checksum bytes and then the records compressed with the PKWARE Data
Compression Library "implode" method. Files cannot be split, so the unit of
parallelism is the file: Spark lists them with the ``binaryFile`` source,
and each task decompresses its own files and emits bounded Arrow batches.
Every field is returned as text, so codes keep their leading zeros.

Two passes run over the files: a header pass that reads only the first
bytes of each file and collects the union of field names (a few names per
file), and the decoding pass with that schema.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

ENCODING = "ISO-8859-1"
# Rows per Arrow batch handed back to Spark.
BATCH_ROWS = 50_000
# Bytes of each file the header pass reads: a dBase header is 32 bytes plus
# 32 per field, so this covers over 2,000 fields.
HEADER_BYTES = 65_536

# Code lengths of the three Huffman codes of the implode format (literals,
# length symbols, distance symbols), in the format's compact form: each byte
# is (repeat count - 1) * 16 + code length, for consecutive symbols.
LITERAL_LENGTHS = bytes([
    11, 124, 8, 7, 28, 7, 188, 13, 76, 4, 10, 8, 12, 10, 12, 10, 8, 23, 8,
    9, 7, 6, 7, 8, 7, 6, 55, 8, 23, 24, 12, 11, 7, 9, 11, 12, 6, 7, 22, 5,
    7, 24, 6, 11, 9, 6, 7, 22, 7, 11, 38, 7, 9, 8, 25, 11, 8, 11, 9, 12,
    8, 12, 5, 38, 5, 38, 5, 11, 7, 5, 6, 21, 6, 10, 53, 8, 7, 24, 10, 27,
    44, 253, 253, 253, 252, 252, 252, 13, 12, 45, 12, 45, 12, 61, 12, 45,
    44, 173,
])
LENGTH_LENGTHS = bytes([2, 35, 36, 53, 38, 23])
DISTANCE_LENGTHS = bytes([2, 20, 53, 230, 247, 151, 248])

# Match lengths: base value and number of extra bits of each length symbol.
# A length of 519 marks the end of the stream.
LENGTH_BASE = (3, 2, 4, 5, 6, 7, 8, 9, 10, 12, 16, 24, 40, 72, 136, 264)
LENGTH_EXTRA = (0, 0, 0, 0, 0, 0, 0, 0, 1, 2, 3, 4, 5, 6, 7, 8)
END_OF_STREAM = 519

MAX_BITS = 13


class DbcFormatError(ValueError):
    """A file is not a well-formed compressed dBase file."""


def expand_lengths(compact: bytes) -> list[int]:
    """Code length of every symbol from the compact form."""
    lengths: list[int] = []
    for b in compact:
        lengths.extend([b & 15] * ((b >> 4) + 1))
    return lengths


def decode_table(lengths: Sequence[int]) -> list[tuple[int, int]]:
    """``(symbol, code length)`` for every value of the next ``MAX_BITS``
    bits of the stream. Codes are canonical (by length, then symbol), stored
    first bit first and inverted, and the stream is read from the least
    significant bit of each byte, so a code of ``n`` bits fixes the low
    ``n`` bits of the index and leaves the others free."""
    table: list[tuple[int, int]] = [(-1, 0)] * (1 << MAX_BITS)
    code = 0
    for n in range(1, MAX_BITS + 1):
        for sym, k in enumerate(lengths):
            if k != n:
                continue
            low = 0
            for j in range(n):
                low |= (((code >> (n - 1 - j)) & 1) ^ 1) << j
            for high in range(1 << (MAX_BITS - n)):
                table[low | (high << n)] = (sym, n)
            code += 1
        code <<= 1
    return table


LITERAL_TABLE = decode_table(expand_lengths(LITERAL_LENGTHS))
LENGTH_TABLE = decode_table(expand_lengths(LENGTH_LENGTHS))
DISTANCE_TABLE = decode_table(expand_lengths(DISTANCE_LENGTHS))

# Bits that hold any first step: the mark, then a literal, or a length with its
# extra bits. A step's entry is its number of bits, below 32, and its value.
STEP_BITS = 16
LITERAL = 1 << 12


@functools.cache
def step_table(coded_literals: int) -> list[int]:
    """For every value of the next bits: ``value * 32 + bits``, where the value is a
    match length, or ``LITERAL`` and the byte."""
    steps = []
    for low in range(1 << STEP_BITS):
        rest = low >> 1
        if low & 1:
            sym, n = LENGTH_TABLE[rest & (1 << MAX_BITS) - 1]
            extra = LENGTH_EXTRA[sym]
            value = LENGTH_BASE[sym] + (rest >> n & (1 << extra) - 1)
            n += extra
        elif coded_literals:
            sym, n = LITERAL_TABLE[rest & (1 << MAX_BITS) - 1]
            value = LITERAL + sym
        else:
            value, n = LITERAL + (rest & 255), 8
        steps.append(value << 5 | n + 1)
    return steps


@functools.cache
def distance_table(low_bits: int) -> list[int]:
    """``distance * 32 + bits`` for every value of the next bits, of which ``low_bits``
    follow the code as they are."""
    found = []
    for low in range(1 << 8 + low_bits):
        sym, n = DISTANCE_TABLE[low & 255]
        found.append(((sym << low_bits) + (low >> n & (1 << low_bits) - 1) + 1) << 5 | n + low_bits)
    return found


def explode(data: bytes, pos: int = 0) -> bytes:
    """Decompress one imploded stream starting at ``pos``.

    Each step, and the distance of a match, is one table lookup and a shift. The bit
    buffer is filled up with zeros past the end of the input, and running past the
    real input is detected by the bits left."""
    if len(data) < pos + 2:
        raise DbcFormatError("compressed stream too short")
    coded_literals, dict_bits = data[pos], data[pos + 1]
    if coded_literals not in (0, 1) or dict_bits not in (4, 5, 6):
        raise DbcFormatError("unknown implode parameters")
    at = pos + 2
    # Bits of the buffer that lie past the end of the input.
    missing = buf = cnt = 0
    out = bytearray()
    steps, far, near = step_table(coded_literals), distance_table(dict_bits), distance_table(2)
    step_mask, far_mask, near_mask = (1 << STEP_BITS) - 1, (1 << 8 + dict_bits) - 1, (1 << 10) - 1
    while True:
        if cnt < 32:
            chunk = data[at:at + 8]
            buf |= int.from_bytes(chunk, "little") << cnt
            at += 8
            cnt += 64
            missing += 64 - 8 * len(chunk)
            if missing >= 128:
                raise DbcFormatError("compressed stream ends early")
        step = steps[buf & step_mask]
        n = step & 31
        buf >>= n
        cnt -= n
        length = step >> 5
        if length >= LITERAL:
            out.append(length - LITERAL)
            continue
        if length == END_OF_STREAM:
            if cnt < missing:
                raise DbcFormatError("compressed stream ends early")
            return bytes(out)
        step = near[buf & near_mask] if length == 2 else far[buf & far_mask]
        n = step & 31
        buf >>= n
        cnt -= n
        distance = step >> 5
        start = len(out) - distance
        if start < 0:
            raise DbcFormatError("match reaches before the start of the output")
        if distance >= length:
            out += out[start:start + length]
        else:
            out += (out[start:] * (length // distance + 1))[:length]


def header_fields(head: bytes) -> list[tuple[str, str, int]]:
    """``(name, type, width)`` of each field in a dBase header."""
    if len(head) < 32:
        raise DbcFormatError("file shorter than a dBase header")
    header_len = int.from_bytes(head[8:10], "little")
    fields = []
    for at in range(32, min(header_len, len(head)) - 31, 32):
        if head[at] == 0x0D:
            break
        name = head[at:at + 11].split(b"\x00", 1)[0].decode(ENCODING).strip()
        fields.append((name, chr(head[at + 11]), head[at + 16]))
    return fields


def decode_columns(content: bytes, encoding: str = ENCODING) -> tuple[list[str], Iterator[list[pa.Array]]]:
    """Field names and the columns of one file in turns of ``BATCH_ROWS`` records,
    every value as text: right-trimmed for character fields, trimmed for the others,
    and NULL when blank. Deleted records are skipped."""
    fields = header_fields(content)
    header_len = int.from_bytes(content[8:10], "little")
    record_len = int.from_bytes(content[10:12], "little")
    n_records = int.from_bytes(content[4:8], "little")
    body = explode(content, header_len + 4)
    if n_records and not record_len:
        raise DbcFormatError("records without a length")
    n_records = min(n_records, len(body) // record_len) if n_records else 0
    records = np.frombuffer(body, np.uint8, n_records * record_len).reshape(n_records, record_len or 1)
    ends = np.flatnonzero(records[:, 0] == 0x1A)
    records = records[: ends[0] if len(ends) else n_records]

    def columns() -> Iterator[list[pa.Array]]:
        for start in range(0, len(records), BATCH_ROWS):
            some = records[start:start + BATCH_ROWS]
            some = some[some[:, 0] != 0x2A]
            at, out = 1, []
            for _name, kind, width in fields:
                out.append(_field(some[:, at:at + width], encoding, kind == "C"))
                at += width
            if len(some):
                yield out

    return [f[0] for f in fields], columns()


def _field(cells: np.ndarray, encoding: str, is_text: bool) -> pa.Array:
    """The values of one field from the bytes of its cells."""
    n, width = cells.shape
    if not width:
        return pa.nulls(n, pa.string())
    if cells.max(initial=0) < 0x80:
        offsets = pa.py_buffer(np.arange(0, (n + 1) * width, width, dtype=np.int32))
        values = pa.StringArray.from_buffers(n, offsets, pa.py_buffer(np.ascontiguousarray(cells)))
    else:
        values = pa.array([c.tobytes().decode(encoding) for c in cells], pa.string())
    trim = pa.compute.utf8_rtrim_whitespace if is_text else pa.compute.utf8_trim_whitespace
    values = trim(values)
    return pa.compute.if_else(pa.compute.equal(values, ""), pa.scalar(None, pa.string()), values)


def decode_file(content: bytes, encoding: str = ENCODING) -> tuple[list[str], Iterator[list[str | None]]]:
    """Field names and an iterator over the records of one file, with the values of
    ``decode_columns``."""
    names, columns = decode_columns(content, encoding)
    return names, (list(row) for some in columns for row in zip(*[c.to_pylist() for c in some]))


def read_head(path: str, size: int = HEADER_BYTES) -> bytes | None:
    """The first ``size`` bytes of a file given by URI, read through the
    file systems Arrow knows (local, HDFS, S3, GCS); None when the scheme
    is not one of them."""
    try:
        from pyarrow import fs

        filesystem, inner = fs.FileSystem.from_uri(path)
        with filesystem.open_input_stream(inner) as f:
            return f.read(size)
    except (ImportError, OSError, ValueError, pa.ArrowException):
        return None


def _header_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = batch.column("path").to_pylist()
        heads = [read_head(p) for p in paths]
        names, order, files = [], [], []
        for path, head in zip(paths, heads):
            if head is None:
                raise DbcFormatError(f"cannot open {path} to read its header")
            for i, (name, _kind, _width) in enumerate(header_fields(head)):
                files.append(path)
                order.append(i)
                names.append(name)
        yield pa.RecordBatch.from_pydict(
            {"path": files, "ordinal": order, "name": names},
            schema=pa.schema([("path", pa.string()), ("ordinal", pa.int32()), ("name", pa.string())]),
        )


def _decode_batches(columns: list[str], encoding: str, problem_column: str | None = None):
    """Decode each file into batches of ``columns``. An unreadable file stops the run,
    or gives one row that says why if there is a ``problem_column``."""
    names_out = [*columns, problem_column] if problem_column else columns
    schema = pa.schema([("source_file", pa.string())] + [(c, pa.string()) for c in names_out])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, contents = batch.column("path"), batch.column("content")
            for i in range(batch.num_rows):
                # One file's bytes at a time: a batch can hold many files.
                path, content = paths[i].as_py(), contents[i].as_py()
                name = path.rsplit("/", 1)[-1]
                try:
                    names, found = decode_columns(content or b"", encoding)
                except DbcFormatError as problem:
                    if not problem_column:
                        raise
                    yield _to_batch(schema, name, [pa.array([str(problem)])], [None] * len(columns) + [0])
                    continue
                where = {n: i for i, n in enumerate(names)}
                picks = [where.get(c) for c in names_out]
                for some in found:
                    yield _to_batch(schema, name, some, picks)

    return run


def _to_batch(schema: pa.Schema, name: str, found: list[pa.Array], picks: list[int | None]) -> pa.RecordBatch:
    """One batch of a file's columns, each picked by its place (None: all NULL)."""
    n = len(found[0])
    arrays = [pa.nulls(n, pa.string()) if p is None else found[p] for p in picks]
    return pa.RecordBatch.from_arrays([pa.array([name] * n, pa.string()), *arrays], schema=schema)


def decode_claim_files(
    files: DataFrame, columns: Sequence[str], problem_column: str = "problem", encoding: str = ENCODING
) -> DataFrame:
    """Every record of files held in a table (``path``, ``content``): ``source_file``,
    the named fields as text (NULL where a file lacks one) and ``problem_column``.

    A file that is empty or breaks off gives no record but one row that names the
    file and the problem, so a damaged transfer is reported and never half read."""
    names = ["source_file", *columns, problem_column]
    schema = StructType([StructField(n, StringType()) for n in names])
    return files.select("path", "content").mapInArrow(_decode_batches(list(columns), encoding, problem_column), schema)


def list_dbc_files(spark: SparkSession, path: str) -> DataFrame:
    """``path, content`` of every ``.dbc`` file under ``path`` (any case)."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.[dD][bB][cC]")
        .load(path)
        .select("path", "content")
    )


def dbc_columns(files: DataFrame) -> list[str]:
    """Union of the field names of all files, in order of first appearance:
    the fields of the first file (by path) in their order, then those that
    later files add. The file source lists paths only (its content column
    is pruned), each task reads the first bytes of its files, and only one
    row per distinct name reaches the driver."""
    names = files.select("path").mapInArrow(_header_batches, "path string, ordinal int, name string")
    first = names.groupBy("name").agg(F.min(F.struct("path", "ordinal")).alias("seen"))
    return [r["name"] for r in first.orderBy("seen").collect()]


def select_dbc_files(spark: SparkSession, path: str, name_pattern: str) -> DataFrame:
    """``path, content`` of the ``.dbc`` files under ``path`` whose name
    matches ``name_pattern``. The names are matched on the listing alone
    (no file is read), and only the matching files are then loaded."""
    listed = list_dbc_files(spark, path).select("path")
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    chosen = [r["path"] for r in listed.filter(name.rlike(name_pattern)).collect()]
    if not chosen:
        return spark.createDataFrame([], "path string, content binary")
    return spark.read.format("binaryFile").load(chosen).select("path", "content")


def scan_dbc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    encoding: str = ENCODING,
    name_pattern: str | None = None,
) -> DataFrame:
    """Every record of every ``.dbc`` file under ``path`` as one table:
    ``source_file`` (the file's name) then one text column per field. With
    ``columns`` (for instance a claim family's required columns) the header
    pass is skipped and fields absent from a file are NULL for its rows.
    With ``name_pattern`` only files whose name matches are read."""
    files = list_dbc_files(spark, path) if name_pattern is None else select_dbc_files(spark, path, name_pattern)
    wanted = list(columns) if columns is not None else (dbc_columns(files) if files.select("path").take(1) else [])
    schema = StructType([StructField("source_file", StringType())] + [StructField(c, StringType()) for c in wanted])
    return files.mapInArrow(_decode_batches(wanted, encoding), schema)
