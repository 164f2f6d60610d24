"""Long byte strings that occur more than once in a corpus.

A suffix array of every byte would be many times the size of the texts, so the
arrays here hold sampled suffixes: those at anchors that the content itself picks.
Every string of LENGTH bytes has its anchor in its first half, and equal strings
have it at the same place, so two long matches always show as two suffixes that
begin alike. The arrays form a logarithmic family: a new batch is merge-scanned
against each level, and levels of equal rank merge.

Strings that share an anchor start at neighbouring bytes and form a run. Runs that
are equal as a whole repeat in full. Runs that only begin alike are split and
compared again, down to single strings, so the answer is exact for every byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimkit.llm.batches import text_bytes, text_slices
from claimkit.llm.near_duplicates import mixed, saved
from claimkit.session import run_folder

LENGTH = 400
GRAM = 32
STEPS = (25, 1)
BATCHES = 3
PIECE = 1 << 20
"""Bytes of text that are hashed at a time; longer texts are cut with an overlap."""
HOT_SHARE = 1000
"""A head with more than one in so many runs is hot; there are fewer hot heads than that."""

PLACE = np.uint64(24)
PLACES = np.uint64((1 << 24) - 1)
FACTOR = 0x5851F42D4C957F2D
BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64), 5)
PACKING = "zstd"
RUN = "key long, s int, n int, p int, head long, body long"


class Hashes:
    """Hashes of any stretch of a byte string in constant time."""

    powers = np.ones(1, np.uint64)
    inverse = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(Hashes.powers) <= len(data):
            size = max(2 * PIECE, 2 * len(data))
            back = pow(FACTOR, -1, 1 << 64)
            for name, factor in (("powers", FACTOR), ("inverse", back)):
                steps = np.full(size, np.uint64(factor))
                steps[0] = 1
                setattr(Hashes, name, np.multiply.accumulate(steps))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODES[data] * Hashes.powers[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * Hashes.inverse[start], 3)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.uint64(0xFFFFFFFFFFFFFFFF))
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def anchored_runs(pieces: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with the same anchor in several texts: number of the text,
    first start, number of strings, anchor, head and body.

    The head is the suffix at the anchor as far as all strings of the run hold it,
    the body all that they cover.
    """
    half = length // 2 + 1
    sizes = np.array([len(p) for p in pieces])
    data = np.frombuffer(b"".join(pieces), np.uint8)
    if len(data) < length:
        return (np.empty(0, np.int64),) * 4 + (np.empty(0, np.uint64),) * 2
    hashes = Hashes(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = (hashes.of(at, at + GRAM) & ~PLACES) | at.astype(np.uint64)
    least = sliding_least(grams, half)[: len(data) - length + 1]
    ends = np.cumsum(sizes)
    begins = ends - sizes
    inside = np.zeros(len(data) + 1, np.int64)
    full = sizes >= length
    np.add.at(inside, begins[full], 1)
    np.add.at(inside, ends[full] - length + 1, -1)
    inside = np.cumsum(inside)[: len(least)].astype(bool)
    first = inside.copy()
    first[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
    first[begins[full]] = True
    start = np.flatnonzero(first)
    counted = np.append(np.cumsum(inside), inside.sum())
    n = np.diff(np.append(counted[start] - 1, counted[-1]))
    anchor = (least[start] & PLACES).astype(np.int64)
    owner = np.searchsorted(ends, start, side="right")
    head = hashes.of(anchor, anchor + length - half + 1)
    body = mixed(hashes.of(start, start + n - 1 + length) + (anchor - start).astype(np.uint64), 9)
    return owner, start - begins[owner], n, anchor - begins[owner], head, body


def split_runs(
    pieces: list[bytes], n: np.ndarray, anchor: np.ndarray, step: int, length: int
) -> tuple[np.ndarray, ...]:
    """Cut runs, each given by the text it covers, wherever the distance to the
    anchor passes a multiple of ``step``. Same results as ``anchored_runs``."""
    sizes = np.array([len(p) for p in pieces])
    begins = np.cumsum(sizes) - sizes
    hashes = Hashes(np.frombuffer(b"".join(pieces), np.uint8))
    run = np.repeat(np.arange(len(n)), n)
    shift = np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n)
    part = (anchor[run] - shift) // step
    first = np.ones(len(run), bool)
    first[1:] = (run[1:] != run[:-1]) | (part[1:] != part[:-1])
    at = np.flatnonzero(first)
    count = np.diff(np.append(at, len(run)))
    owner, start, part = run[at], shift[at], part[at]
    base = begins[owner]
    near = base + anchor[owner] - part * step
    head = mixed(hashes.of(near, near - step + 1 + length) + part.astype(np.uint64), 8)
    body = hashes.of(base + start, base + start + count - 1 + length)
    body = mixed(body + (anchor[owner] - start).astype(np.uint64), 9)
    return owner, start, count, anchor[owner], head, body


def _run_batch(keys: np.ndarray, shift: np.ndarray, found: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    owner, start, n, anchor, head, body = found
    return pa.RecordBatch.from_arrays(
        [
            pa.array(keys[owner]),
            pa.array((start + shift[owner]).astype(np.int32)),
            pa.array(n.astype(np.int32)),
            pa.array((anchor + shift[owner]).astype(np.int32)),
            pa.array(head.view(np.int64)),
            pa.array(body.view(np.int64)),
        ],
        names=["key", "s", "n", "p", "head", "body"],
    )


def all_runs(rows: DataFrame, length: int) -> DataFrame:
    """The runs of all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "size", PIECE):
            pieces, keys, shift = [], [], []
            size = 0
            for key, text in zip(batch.column("key").to_pylist(), unpacked(batch)):
                for at in range(0, max(1, len(text) - length + 1), PIECE):
                    pieces.append(text[at : at + PIECE + length - 1])
                    keys.append(key)
                    shift.append(at)
                    size += len(pieces[-1])
                    if size >= PIECE:
                        yield _run_batch(np.array(keys), np.array(shift), anchored_runs(pieces, length))
                        pieces, keys, shift, size = [], [], [], 0
            if pieces:
                yield _run_batch(np.array(keys), np.array(shift), anchored_runs(pieces, length))

    return rows.select("key", "size", "packed").mapInArrow(run, RUN)


def finer_runs(rows: DataFrame, open_runs: DataFrame, step: int, length: int) -> DataFrame:
    """The open runs (key, s, n, p) of all texts, cut by ``step``."""
    by_text = open_runs.groupBy("key").agg(F.sort_array(F.collect_set(F.struct("s", "n", "p"))).alias("runs"))
    joined = join_texts(rows, by_text).where("runs is not null")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "size", PIECE // 2):
            pieces, table, size = [], [], 0
            for key, text, runs in zip(batch.column("key").to_pylist(), unpacked(batch), batch.column("runs")):
                for r in runs.as_py():
                    s, n, p = r["s"], r["n"], r["p"]
                    pieces.append(text[s : s + n - 1 + length])
                    table.append((key, s, n, p - s))
                    size += len(pieces[-1])
                    if size >= PIECE:
                        yield cut(pieces, table)
                        pieces, table, size = [], [], 0
            if pieces:
                yield cut(pieces, table)

    def cut(pieces: list[bytes], table: list[tuple[int, int, int, int]]) -> pa.RecordBatch:
        keys, shift, n, anchor = np.array(table, np.int64).T
        return _run_batch(keys, shift, split_runs(pieces, n, anchor, step, length))

    return joined.select("key", "size", "packed", "runs").mapInArrow(run, RUN)


def packed(rows: DataFrame) -> DataFrame:
    """Replace ``text`` by its ``size`` in bytes and its ``packed`` form. Texts packed one
    by one take two thirds of the disk that Spark's own compression needs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = text_bytes(batch)
            columns = [
                batch.column("id"),
                batch.column("key"),
                pa.array([len(text) for text in texts], pa.int32()),
                pa.array([pa.compress(text, PACKING, asbytes=True) for text in texts], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "key", "size", "packed"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.select("id", "key", "text").mapInArrow(run, f"id {kind}, key long, size int, packed binary")


def unpacked(batch: pa.RecordBatch) -> list[bytes]:
    sizes, texts = batch.column("size").to_pylist(), batch.column("packed").to_pylist()
    return [pa.decompress(text, size, PACKING, asbytes=True) if size else b"" for size, text in zip(sizes, texts)]


def by_key(rows: DataFrame) -> DataFrame:
    """Deal the packed texts out by key and keep them so: they move once, and what is
    joined to them later comes to where they are."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return packed(rows).repartition(parts, "key").persist(StorageLevel.DISK_ONLY)


def join_texts(rows: DataFrame, by_text: DataFrame) -> DataFrame:
    """Add a table with an array of ranges per text to the texts of ``by_key``."""
    return rows.join(by_text.hint("shuffle_hash"), "key", "left")


def join_heads(runs: DataFrame, heads: DataFrame) -> DataFrame:
    """Runs whose head is in ``heads`` (``head``, ``count``, ``whole``). The few hot heads
    go to their runs, so that no task gets all runs of one."""
    hot = F.col("count") > runs.count() / HOT_SHARE
    few = F.broadcast(heads.where(hot).select("head", "whole"))
    others = runs.join(few, "head", "left_anti").join(heads.where(~hot).select("head", "whole"), "head")
    return runs.join(few, "head").unionByName(others)


def counted(runs: DataFrame) -> DataFrame:
    """One row per head: how many runs have it and the range of their bodies."""
    return runs.groupBy("head").agg(
        F.count("*").alias("count"), F.min("body").alias("low"), F.max("body").alias("high")
    )


def combined(heads: DataFrame) -> DataFrame:
    return heads.groupBy("head").agg(
        F.sum("count").alias("count"), F.min("low").alias("low"), F.max("high").alias("high")
    )


class SuffixLevels:
    """A logarithmic family of sampled suffix arrays in a shared folder.

    Each level is a table of heads; a level of rank r holds 2**r batches.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.levels: list[tuple[int, DataFrame]] = []
        self.written = 0

    def _save(self, heads: DataFrame) -> DataFrame:
        self.written += 1
        return saved(self.spark, heads, f"{self.folder}/{self.written}", "zstd")

    def add(self, runs: DataFrame) -> DataFrame:
        """Add a batch; returns the heads that it shares with itself or a level."""
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (rank, one), (_, other) = self.levels.pop(), self.levels.pop()
            self.levels.append((rank + 1, self._save(combined(one.union(other)))))
        batch = self._save(counted(runs))
        matches = [batch.where("count > 1")]
        for _, level in self.levels:
            both = batch.join(level.toDF("head", "count2", "low2", "high2"), "head")
            matches.append(
                both.select(
                    "head",
                    (F.col("count") + F.col("count2")).alias("count"),
                    F.least("low", "low2").alias("low"),
                    F.greatest("high", "high2").alias("high"),
                )
            )
        self.levels.append((0, batch))
        return reduce(DataFrame.union, matches)


def repeated_ranges(rows: DataFrame, length: int) -> DataFrame:
    """Runs of repeated strings: ``key``, ``s``, ``n``."""
    spark = rows.sparkSession
    folder = run_folder(spark, "repeats")
    runs = saved(spark, all_runs(rows, length), f"{folder}/runs", "zstd")
    levels = SuffixLevels(spark, f"{folder}/levels")
    batches = [levels.add(runs.where(F.pmod("key", F.lit(BATCHES)) == b)) for b in range(BATCHES)]
    shared = combined(reduce(DataFrame.union, batches))
    found = []
    for turn, step in enumerate((*STEPS, 0)):
        if turn:
            shared = counted(runs).where("count > 1")
        whole = F.lit(True) if step == 0 else F.col("low") == F.col("high")
        shared = saved(spark, shared.select("head", "count", whole.alias("whole")), f"{folder}/shared{turn}")
        # Of a run that repeats as a whole, only its place is needed any more.
        rest = [F.when(~F.col("whole"), F.col(c)).alias(c) for c in ("p", "head", "body")]
        matched = join_heads(runs, shared).select("key", "s", "n", "whole", *rest)
        matched = saved(spark, matched, f"{folder}/matched{turn}", "zstd")
        found.append(matched.where("whole").select("key", "s", "n"))
        if step == 0:
            break
        # Of runs that are equal as a whole, one goes on to be compared with the others.
        equal = matched.where("not whole").groupBy("head", "body").agg(
            F.count("*").alias("count"), F.min(F.struct("key", "s", "n", "p")).alias("run")
        )
        equal = saved(spark, equal, f"{folder}/equal{turn}")
        repeated = equal.where("count > 1").select("head", "body")
        found.append(matched.where("not whole").join(repeated, ["head", "body"]).select("key", "s", "n"))
        open_runs = equal.select("run.*")
        if open_runs.isEmpty():
            break
        runs = saved(spark, finer_runs(rows, open_runs, step, length), f"{folder}/runs{turn}")
    return reduce(DataFrame.union, found)


def remove_repeats(
    docs: DataFrame, length: int = LENGTH, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also starts
    anywhere else, in the same text or another.

    Returns one row per row of ``docs``: the id column, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed stretches) and ``kept_bytes`` (binary, since a cut
    may fall within a character). A null text counts as empty; texts below ``length``
    stay whole. Of repeated rows nothing is left, as each repeats the other.
    """
    rows = docs.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"),
    ).withColumn("key", F.xxhash64("id", "text"))
    rows = by_key(rows)
    ranges = repeated_ranges(rows, length).groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("s", (F.col("s") + F.col("n") - 1 + length).alias("e")))).alias("cuts")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "size"):
            removed, spans, kept = [], [], []
            for text, cuts in zip(unpacked(batch), batch.column("cuts").to_pylist()):
                parts, end, count = [], 0, 0
                for cut in cuts or ():
                    if cut["s"] > end or not count:
                        parts.append(text[end : cut["s"]])
                        count += 1
                    end = max(end, cut["e"])
                parts.append(text[end:])
                kept.append(b"".join(parts))
                removed.append(len(text) - len(kept[-1]))
                spans.append(count)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array([r + len(k) for r, k in zip(removed, kept)], pa.int64()),
                    pa.array(removed, pa.int64()),
                    pa.array(spans, pa.int64()),
                    pa.array(kept, pa.binary()),
                ],
                names=["id", "n_bytes", "n_removed", "n_spans", "kept_bytes"],
            )

    kind = rows.schema["id"].dataType.simpleString()
    return (
        join_texts(rows, ranges)
        .select("id", "size", "packed", "cuts")
        .mapInArrow(run, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept_bytes binary")
        .withColumnRenamed("id", id_column)
    )
