"""Token ids of documents in length-delimited binary files with an index.

A file is a run of records, one per document:

    length     unsigned 64-bit, bytes of the payload
    checksum   masked CRC-32 of the length field
    payload    id (signed 64-bit), flags (1 byte), then the token ids
    checksum   masked CRC-32 of the payload
    0x0A       end of record

All numbers are little-endian. The low bits of the flags are the bytes of a
token id (2 or 4); bit 7 marks a null document id. A checksum is masked as
``rotate_right(crc, 15) + 0xA282EAD8`` so that data which itself holds
checksums is safe. Since a record ends with a line feed, Spark's text writer
can write the files to any store it knows, with its commit protocol: a lost
executor leaves no partial file.
"""

from __future__ import annotations

import functools
import struct
import zlib
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimkit.llm.batches import SLICE_BYTES, PieceCache, text_bytes, text_slices, tokenizer_path
from claimkit.llm.bpe import WORD_MODEL

END_ID = 2
NULL_ID = 0x80
HEADER = struct.Struct("<QI")
LEAD = struct.Struct("<qB")
RECORDS_PER_FILE = 50_000
CACHED_PIECES = 600_000
ENCODED_BYTES = 4 << 20
"""Text whose new pieces are encoded together."""


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: bytes, width: int) -> bytes:
    """One record without its last byte, which the text writer adds."""
    payload = LEAD.pack(doc_id or 0, width | (NULL_ID if doc_id is None else 0)) + ids
    size = struct.pack("<Q", len(payload))
    return b"%b%b%b%b" % (
        size,
        masked_crc(size).to_bytes(4, "little"),
        payload,
        masked_crc(payload).to_bytes(4, "little"),
    )


def read_frame(data: memoryview, at: int) -> tuple[int | None, np.ndarray, int]:
    """Document id, token ids and end of the record that begins at ``at``.

    Raises ValueError if a checksum or the end mark is wrong.
    """
    size, check = HEADER.unpack_from(data, at)
    start = at + HEADER.size
    end = start + size
    if masked_crc(data[at : at + 8]) != check or end + 5 > len(data):
        raise ValueError(f"damaged length at byte {at}")
    payload = data[start:end]
    if masked_crc(payload).to_bytes(4, "little") + b"\n" != bytes(data[end : end + 5]):
        raise ValueError(f"damaged record at byte {at}")
    doc_id, flags = LEAD.unpack_from(payload)
    ids = np.frombuffer(payload[LEAD.size :], dtype=f"<u{flags & 0x7F}").astype("<u4")
    return None if flags & NULL_ID else doc_id, ids, end + 5


@functools.cache
def piece_encoder(path: str) -> tuple[PieceCache, int]:
    """The library's ids of pieces between white space, which its word
    tokenizers encode on their own, and the bytes an id needs."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    width = 2 if tokenizer.get_vocab_size() <= 1 << 16 else 4
    kind = "H" if width == 2 else "I"

    def encode(piece: bytes) -> bytes:
        return array(kind, tokenizer.encode(piece.decode(), add_special_tokens=False).ids).tobytes()

    def encode_many(pieces: list[bytes]) -> Iterator[bytes]:
        # One line per piece; a token belongs to the line in which it starts.
        lines = [piece.decode() for piece in pieces]
        found = tokenizer.encode("\n".join(lines), add_special_tokens=False)
        begins = np.cumsum([0, *(len(line) + 1 for line in lines)])
        cuts = (np.searchsorted([start for start, _ in found.offsets], begins) * width).tolist()
        ids = array(kind, found.ids).tobytes()
        return (ids[a:b] for a, b in zip(cuts, cuts[1:]))

    return PieceCache(encode, encode_many, CACHED_PIECES, keep_old=False), width


def write_token_files(
    docs: DataFrame,
    target: str,
    path: str | None = None,
    end_id: int = END_ID,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Encode every whole text, add ``end_id`` and write the records in
    ascending order of the id.

    The tokenizer must drop white space. A null or empty text gives a record
    with the end id alone. Rows with the same id follow each other in the order
    of the input; a null id comes first. ``target`` must not exist yet. Texts are
    dealt out by ranges of (id, input order), so no id can overload a task.
    """
    path = path or tokenizer_path(WORD_MODEL)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, width = piece_encoder(path)
        end = end_id.to_bytes(width, "little")
        for batch in text_slices(batches, limit=ENCODED_BYTES):
            split = [text.split() for text in text_bytes(batch)]
            pieces.learn(chain.from_iterable(split))
            records = [
                frame(doc_id, b"".join(map(pieces.__getitem__, words)) + end, width)
                for doc_id, words in zip(batch.column("id").to_pylist(), split)
            ]
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["value"])

    rows = docs.select(
        F.col(id_column).cast("long").alias("id"),
        F.monotonically_increasing_id().alias("place"),
        F.col(text_column).cast("string").alias("text"),
    )
    ordered = rows.repartitionByRange("id", "place").sortWithinPartitions("id", "place")
    records = ordered.select("id", "text").mapInArrow(run, "value binary")
    records.select(F.col("value").cast("string")).write.option(
        "maxRecordsPerFile", RECORDS_PER_FILE
    ).text(target)


def read_token_files(spark: SparkSession, target: str, wanted: DataFrame | None = None) -> DataFrame:
    """Read records back and verify their checksums.

    Returns ``file``, ``offset``, ``length`` (bytes with the frame), ``doc_id``,
    ``ids`` (the token ids as unsigned 32-bit little-endian binary) and
    ``before`` (token ids before it in its file, or null for chosen records).
    ``wanted`` holds rows of the index; only their records are then read, each
    straight from its offset.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                name = batch.column("file")[row].as_py()
                data = memoryview(batch.column("content")[row].as_buffer())
                chosen = batch.column("offsets")[row].as_py()
                out: list[tuple] = []
                size = at = before = 0
                places = iter(chosen) if chosen is not None else None
                while (at := next(places, None)) is not None if places else at < len(data):
                    doc_id, ids, end = read_frame(data, at)
                    out.append((name, at, end - at, doc_id, ids.tobytes(), None if places else before))
                    before += len(ids)
                    size += end - at
                    at = end
                    if size > SLICE_BYTES:
                        yield rows(out)
                        out, size = [], 0
                if out:
                    yield rows(out)

    def rows(out: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in zip(zip(*out), shape)], schema=shape
        )

    shape = pa.schema(
        [
            ("file", pa.string()),
            ("offset", pa.int64()),
            ("length", pa.int64()),
            ("doc_id", pa.int64()),
            ("ids", pa.binary()),
            ("before", pa.int64()),
        ]
    )
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(target)
    files = files.select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")
    if wanted is None:
        files = files.withColumn("offsets", F.lit(None).cast("array<long>"))
    else:
        offsets = wanted.groupBy("file").agg(F.sort_array(F.collect_list("offset")).alias("offsets"))
        files = files.join(offsets, "file")
    return files.select("file", "content", "offsets").mapInArrow(
        run, "file string, offset long, length long, doc_id long, ids binary, before long"
    )


def write_index(spark: SparkSession, target: str, index: str) -> None:
    """Read the files once and write where each record is: ``file``, ``offset``,
    ``length``, ``doc_id``, ``before``, ``n_tokens`` and ``ids_crc32``."""
    read_token_files(spark, target).select(
        "file",
        "offset",
        "length",
        "doc_id",
        "before",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    ).write.parquet(index)


def read_index(spark: SparkSession, index: str) -> DataFrame:
    """The index with ``start``: the token ids of all documents before it.

    One row per file is summed up in order; no row per document is.
    """
    records = spark.read.parquet(index)
    part = F.regexp_extract("file", r"^part-(\d+)", 1).cast("long")
    split = F.regexp_extract("file", r"-c(\d+)\b", 1).cast("long")
    earlier = Window.orderBy(part, split).rowsBetween(Window.unboundedPreceding, -1)
    totals = records.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    files = totals.select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("file_start"))
    return records.join(files, "file").withColumn("start", F.col("file_start") + F.col("before"))
