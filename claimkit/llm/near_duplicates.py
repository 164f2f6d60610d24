"""Near-duplicate documents: similarity sketches, banding, exact verification.

Documents are sets of word shingles. A fast similarity sketch places every
shingle in one random bin per round and stops when all bins are full; the last
rounds fill one given bin each, so every coordinate gets a value. Sets that
agree in a whole band of coordinates meet in a bucket.

A bucket is never paired out. Its members are first compared exactly with one of
them, the hub: the set that meets the most others. Two members that are similar enough
to it are in one group, whatever their own similarity. Only members that are not can
have links that are still unknown; these are compared with all members of the hub, in
blocks, and a block returns one row per set at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimkit.llm.batches import PieceCache, text_bytes, text_slices
from claimkit.session import run_folder

BANDS = 40
ROWS = 5
"""With 40 bands of 5 a pair at similarity 0.8 is missed once in 10 million."""
BROADCAST_NODES = 500_000
HUB_SHARE = 500
"""Members that are compared with a copy of their hub; larger groups are dealt out."""
BLOCK = 400
"""Sets on each side of a block that are compared with each other."""
COLUMNS = 4096

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
WORD_HASH = PieceCache(xxhash.xxh3_64_intdigest)
EMPTY = np.empty(0, np.uint64)


def mixed(x: np.ndarray, seed: int) -> np.ndarray:
    """Spread 64-bit numbers evenly, differently for each seed."""
    x = x ^ np.uint64(seed * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``size`` words, A-Z lower-cased.

    A shorter text is one run as a whole; a text without words has none.
    """
    words = text.translate(LOWER).split()
    if not words:
        return EMPTY
    hashes = np.fromiter(map(WORD_HASH.__getitem__, words), np.uint64, len(words))
    runs = max(1, len(words) - size + 1)
    total = np.zeros(runs, np.uint64)
    for k in range(min(size, len(words))):
        total = mixed(total + hashes[k : k + runs], k + 1)
    return np.unique(total)


def sketches(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """The sketches of several sets at once, one row each; empty sets get zeros."""
    out = np.full(len(sets) * bins, np.uint64(0xFFFFFFFFFFFFFFFF))
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    items = np.concatenate([*sets, EMPTY])
    full = np.zeros(len(out), bool)
    for turn in range(2 * bins):
        if not len(items):
            break
        value = mixed(items, turn + 100)
        if turn < bins:
            place = owner * bins + ((value >> np.uint64(40)) % np.uint64(bins)).astype(np.int64)
        else:
            place = owner * bins + (turn - bins)
        open_ = ~full[place]
        np.minimum.at(out, place[open_], mixed(value[open_], 7))
        full[place] = True
        left = ~full.reshape(-1, bins).all(axis=1)
        stay = left[owner]
        if not stay.all():
            owner, items = owner[stay], items[stay]
    return np.where(full, out, np.uint64(0)).reshape(-1, bins)


def band_keys(sketch: np.ndarray, rows: int) -> np.ndarray:
    bands = sketch.reshape(len(sketch), -1, rows)
    key = np.zeros(bands.shape[:2], np.uint64) + np.arange(bands.shape[1], dtype=np.uint64)
    for k in range(rows):
        key = mixed(key + bands[:, :, k], k + 1)
    return key.view(np.int64)


def _lists(values: np.ndarray, sizes: list[int]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def with_nodes(docs: DataFrame, doc_id: Column, *columns: str) -> DataFrame:
    """Columns of ``docs`` with ``node``, a digest of id and text that tells
    documents apart even if ids repeat."""
    known = F.coalesce(doc_id.cast("long").cast("string"), F.lit("-"))
    return docs.select(*columns, F.unhex(F.md5(F.concat_ws(":", known, F.col("text").cast("string")))).alias("node"))


def signatures(rows: DataFrame, words: int) -> DataFrame:
    """Size, a 128-bit digest and the band keys of every document's shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = [shingles(text, words) for text in text_bytes(batch)]
            digests = [
                [int(mixed(s, seed).sum(dtype=np.uint64)) - (1 << 63) for s in sets] for seed in (11, 12)
            ]
            keys = band_keys(sketches(sets, BANDS * ROWS), ROWS)
            keys = keys[[len(s) > 0 for s in sets]].reshape(-1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    batch.column("node"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    *(pa.array(d, pa.int64()) for d in digests),
                    _lists(keys, [BANDS * (len(s) > 0) for s in sets]),
                ],
                names=["id", "node", "n", "a", "b", "keys"],
            )

    return rows.mapInArrow(run, "id long, node binary, n long, a long, b long, keys array<long>")


def texts_of(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (with ``node``) with the nodes' texts, each read once."""
    nodes = wanted.select("node").distinct()
    nodes = F.broadcast(nodes) if nodes.count() <= BROADCAST_NODES else nodes
    texts = rows.select("node", "text").join(nodes, "node", "left_semi").dropDuplicates(["node"])
    return texts.join(wanted, "node")


def compare_with_hubs(rows: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Compare the texts of each pair (node, hub) exactly; adds ``linked``."""
    share = F.pmod(F.hash("node"), F.ceil(F.col("size") / HUB_SHARE).cast("int"))
    sizes = pairs.groupBy("hub").agg(F.count("*").alias("size"))
    members = pairs.join(sizes, "hub").select("node", "hub", share.alias("share"), F.lit(1).alias("role"))
    hubs = sizes.select(
        F.col("hub").alias("node"),
        "hub",
        F.explode(F.sequence(F.lit(0), F.ceil(F.col("size") / HUB_SHARE).cast("int") - 1)).alias("share"),
        F.lit(0).alias("role"),
    )
    dealt = (
        texts_of(rows, members.unionByName(hubs))
        .repartition("hub", "share")
        .sortWithinPartitions("hub", "share", "role")
        .select("node", "hub", "role", "text")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub = EMPTY
        for batch in text_slices(batches):
            linked = []
            for role, text in zip(batch.column("role").to_pylist(), text_bytes(batch)):
                own = shingles(text, words)
                if role == 0:
                    hub = own
                    continue
                common = len(np.intersect1d(own, hub, assume_unique=True))
                linked.append(100 * common >= percent * (len(hub) + len(own) - common))
            members = batch.filter(pa.compute.equal(batch.column("role"), 1))
            yield pa.RecordBatch.from_arrays(
                [members.column("node"), members.column("hub"), pa.array(linked, pa.bool_())],
                names=["node", "hub", "linked"],
            )

    return dealt.mapInArrow(run, "node binary, hub binary, linked boolean")


def compare_the_rest(rows: DataFrame, compared: DataFrame, words: int, percent: int) -> DataFrame:
    """Links of the members that their hub does not hold, as (a, b) where ``b`` is the
    smallest node that ``a`` reaches within a block."""
    sizes = compared.groupBy("hub").agg(
        F.count("*").alias("size"), F.count_if(~F.col("linked")).alias("apart")
    )
    blocks = lambda count: F.ceil(F.col(count) / BLOCK).cast("int")
    members = compared.join(sizes.where("apart > 0 and size > 1"), "hub")
    own = lambda count: F.pmod(F.hash("node"), blocks(count))
    every = lambda count: F.explode(F.sequence(F.lit(0), blocks(count) - 1))
    apart = members.where(~F.col("linked")).select(
        "node", "hub", own("apart").alias("i"), every("size").alias("j"), F.lit(True).alias("apart")
    )
    others = members.select(
        "node", "hub", every("apart").alias("i"), own("size").alias("j"), F.lit(False).alias("apart")
    )

    def run(block: pa.Table) -> pa.Table:
        nodes = block.column("node").to_pylist()
        apart = np.array(block.column("apart").to_pylist(), bool)
        sets = [shingles(text, words) for text in text_bytes(block.combine_chunks())]
        size = np.array([len(s) for s in sets])
        shared = common_counts(sets, apart)
        similar = 100 * shared >= percent * (size[apart][:, None] + size[~apart][None, :] - shared)
        order = np.argsort(np.argsort(np.array(nodes, dtype="S16")))
        left, right = order[apart], order[~apart]
        while True:  # the smallest node spreads until nothing changes
            low = np.where(similar, right[None, :], len(nodes)).min(axis=1, initial=len(nodes))
            new_left = np.minimum(left, low)
            low = np.where(similar, new_left[:, None], len(nodes)).min(axis=0, initial=len(nodes))
            new_right = np.minimum(right, low)
            if (new_left == left).all() and (new_right == right).all():
                break
            left, right = new_left, new_right
        by_order = sorted(range(len(nodes)), key=order.__getitem__)
        ends = np.empty(len(nodes), np.int64)
        ends[apart], ends[~apart] = left, right
        links = {(nodes[k], nodes[by_order[e]]) for k, e in enumerate(ends.tolist())}
        a, b = zip(*sorted((x, y) for x, y in links if x != y)) if any(x != y for x, y in links) else ((), ())
        return pa.table({"a": pa.array(a, pa.binary()), "b": pa.array(b, pa.binary())})

    dealt = texts_of(rows, apart.unionByName(others)).select("node", "hub", "i", "j", "apart", "text")
    return dealt.groupBy("hub", "i", "j").applyInArrow(run, "a binary, b binary")


def common_counts(sets: list[np.ndarray], apart: np.ndarray) -> np.ndarray:
    """How many elements each set that is apart shares with each other one."""
    items = np.concatenate([*sets, EMPTY])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(items, return_inverse=True, return_counts=True)
    stay = count[column] > 1
    _, column = np.unique(column[stay], return_inverse=True)
    owner = owner[stay]
    place = np.where(apart, np.cumsum(apart), np.cumsum(~apart)) - 1
    total = np.zeros((apart.sum(), (~apart).sum()), np.float32)
    for start in range(0, column.max(initial=-1) + 1, COLUMNS):
        part = (column >= start) & (column < start + COLUMNS)
        sides = []
        for side in (apart, ~apart):
            chosen = part & side[owner]
            table = np.zeros((side.sum(), COLUMNS), np.float32)
            table[place[owner[chosen]], column[chosen] - start] = 1
            sides.append(table)
        total += sides[0] @ sides[1].T
    return total.astype(np.int64)


def hub_pairs(sets: DataFrame) -> DataFrame:
    """Each set (``node``) with the ``hub`` of each of its buckets."""
    rows = sets.select("node", F.explode("keys").alias("key"))
    sizes = rows.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    met = rows.join(sizes, "key")
    met = met.join(met.groupBy("node").agg(F.sum("size").alias("met")), "node")
    hubs = met.groupBy("key").agg(F.min(F.struct(-F.col("met"), "node")).alias("hub"))
    pairs = met.join(hubs, "key").select("node", F.col("hub.node").alias("hub"))
    return pairs.where(F.col("node") != F.col("hub")).distinct()


def saved(spark: SparkSession, rows: DataFrame, folder: str, compression: str = "snappy") -> DataFrame:
    """Write an intermediate table to the shared folder and read it back."""
    rows.write.parquet(folder, compression=compression)
    return spark.read.parquet(folder)


def components(spark: SparkSession, links: DataFrame, folder: str) -> DataFrame:
    """The smallest node that each linked node (``a``, ``b``) can reach.

    Stars are pulled towards their smallest node in turns until nothing moves;
    each turn is written out, which cuts the lineage.
    """
    edges = saved(spark, links.select("a", "b").where("a != b").distinct(), f"{folder}/0")
    turn = 0
    while True:
        turn += 1
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a != b").distinct()
        low = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = low.groupBy("a").agg(F.min("b").alias("m"))
        small = low.join(least, "a").select("b", "m").where("b != m").union(least).distinct()
        small = saved(spark, small.toDF("a", "b"), f"{folder}/{turn}")
        changed = small.exceptAll(edges).limit(1).count() or edges.exceptAll(small).limit(1).count()
        edges = small
        if not changed:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicates(
    docs: DataFrame,
    words: int = 5,
    similarity: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group documents whose shingle sets have at least this Jaccard similarity,
    directly or through others.

    Returns one row per row of ``docs``: the id column, ``node`` (equal for equal
    rows), ``n_shingles``, ``component_id`` (the smallest id of the group),
    ``root`` (a node that tells groups apart even if ids repeat) and ``kept`` (it is the
    document with the smallest id). Null, empty and blank texts have no shingles
    and stand alone. A null id forms a group like any other and counts as larger
    than all ids.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near_duplicates")
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    rows = with_nodes(rows, F.col("id"), "id", "text")
    signed = saved(spark, signatures(rows, words), f"{folder}/signatures")
    full = signed.where("n > 0")
    same = ["n", "a", "b"]
    sets = saved(
        spark,
        full.groupBy(*same).agg(F.min("node").alias("node"), F.min("id").alias("id"), F.min_by("keys", "node").alias("keys")),
        f"{folder}/sets",
    )
    percent = round(100 * similarity)
    pairs = saved(spark, hub_pairs(sets), f"{folder}/pairs")
    if pairs.isEmpty():
        groups = sets.select(*same, F.col("id").alias("component_id"), F.col("node").alias("root"))
    else:
        compared = saved(spark, compare_with_hubs(rows, pairs, words, percent), f"{folder}/compared")
        links = compared.where("linked").select(F.col("node").alias("a"), F.col("hub").alias("b"))
        links = links.union(compare_the_rest(rows, compared, words, percent))
        roots = sets.join(components(spark, links, f"{folder}/links"), "node", "left")
        roots = roots.withColumn("root", F.coalesce("root", "node"))
        least = roots.groupBy("root").agg(F.min("id").alias("component_id"))
        groups = roots.join(least, "root").select(*same, "component_id", "root")
    joined = signed.join(groups, same, "left").withColumn(
        "component_id", F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id"))
    )
    return joined.select(
        F.col("id").alias(id_column),
        "node",
        F.col("n").alias("n_shingles"),
        "component_id",
        F.when(F.col("n") > 0, F.col("root")).otherwise(F.col("node")).alias("root"),
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
    )
