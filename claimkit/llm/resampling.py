"""Draw the documents that look most like a target, by importance weights.

Texts are bags of features, runs of words that are hashed into buckets. A bucket's
gain tells how much more common it is in the target than in the corpus. A
document's weight is the sum of gains over its features, and noise drawn from its
id makes the best scores a random sample in proportion to the weights.

Weights are summed up in bits. A document's bucket counts are bit planes: plane k has
a bit for every bucket whose count has the k-th bit set. Gains are such planes too,
one set for positive and one for negative gains. The common bits of two planes,
counted and multiplied by the planes' powers of two, add up to the exact weight.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimkit.llm.batches import PieceCache, text_bytes, text_slices
from claimkit.llm.near_duplicates import saved
from claimkit.session import run_folder

BUCKETS = 10_000
DOCS_AT_ONCE = 256
CACHED_WORDS = 150_000
EMPTY = np.empty(0, np.int64)

# Digits, letters with A-Z in lower case, and all bytes beyond ASCII; the rest parts words.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


class Features:
    """Hashes texts into buckets, with the buckets of single words remembered."""

    def __init__(self, buckets: int, run: int):
        self.buckets, self.run = buckets, run
        self.words = PieceCache(self.bucket, entries=CACHED_WORDS)

    def bucket(self, feature: bytes) -> int:
        return zlib.crc32(feature) % self.buckets

    def find(self, text: bytes) -> tuple[np.ndarray, int]:
        """The buckets of all features of a text, repeats kept, and its words."""
        words = text.translate(WORD_BYTES).split()
        longer = (
            self.bucket(b" ".join(words[i : i + n])) for n in range(2, self.run + 1) for i in range(len(words) - n + 1)
        )
        found = chain(map(self.words.__getitem__, words), longer)
        return np.fromiter(found, np.int64), len(words)


def bit_planes(owner: np.ndarray, bucket: np.ndarray, count: np.ndarray, rows: int, buckets: int) -> np.ndarray:
    """Planes of counts: [k, row] has a bit for each bucket whose count has bit k.

    Each pair of owner and bucket may come once only.
    """
    words = -(-buckets // 64)
    planes = np.zeros((int(count.max(initial=0)).bit_length(), rows * words), np.uint64)
    order = np.lexsort((bucket, owner))
    word, bit = (owner * words + bucket // 64)[order], np.uint64(1) << (bucket[order] % 64).astype(np.uint64)
    count = count[order]
    for k, plane in enumerate(planes):
        chosen = (count >> k & 1).astype(bool)
        begins = np.flatnonzero(np.diff(word[chosen], prepend=-1))
        if len(begins):
            plane[word[chosen][begins]] = np.bitwise_or.reduceat(bit[chosen], begins)
    return planes.reshape(len(planes), rows, words)


def weights(counts: np.ndarray, gains: np.ndarray) -> np.ndarray:
    """Sum of count times gain for each row of count planes.

    ``gains`` has the planes of positive gains, then those of negative ones.
    """
    total = np.zeros(counts.shape[1], np.int64)
    for sign, side in zip((1, -1), gains):
        for j, gain in enumerate(side):
            for k, plane in enumerate(counts):
                total += sign * (np.bitwise_count(plane & gain).sum(axis=1, dtype=np.int64) << (j + k))
    return total


def _texts(docs: DataFrame, text_column: str, *columns: Column) -> DataFrame:
    return docs.select(*columns, F.col(text_column).cast("string").alias("text"))


def bucket_totals(docs: DataFrame, text_column: str = "text", buckets: int = BUCKETS, run: int = 1) -> np.ndarray:
    """How many features of all texts fall into each bucket.

    Every task adds up its own texts first, so a table's size does not matter to the
    shuffle or the driver, which get at most one number per bucket.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features(buckets, run)
        total = np.zeros(buckets, np.int64)
        for batch in text_slices(batches):
            for text in text_bytes(batch):
                total += np.bincount(features.find(text)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    found = _texts(docs, text_column).mapInArrow(add_up, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of a bucket's smoothed share in the target over that in
    the corpus, rounded down."""
    size = len(corpus)
    all_corpus, all_target = float(corpus.sum() + size), float(target.sum() + size)
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
            for s, t in zip(corpus.tolist(), target.tolist())
        ]
    )


def importance_weights(
    docs: DataFrame,
    gains: np.ndarray,
    run: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The weight of every whole text: the id column, ``n_words``, ``n_features``
    and ``weight``. Null texts and texts without words have weight 0."""
    place = np.arange(len(gains))
    signed = [np.maximum(sign * gains, 0) for sign in (1, -1)]
    gain_planes = [bit_planes(0 * place, place, side, 1, len(gains))[:, 0] for side in signed]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features(len(gains), run)
        for batch in text_slices(batches):
            texts = text_bytes(batch)
            words: list[int] = []
            sizes: list[int] = []
            total: list[int] = []
            for start in range(0, len(texts), DOCS_AT_ONCE):
                found, n_words = zip(*map(features.find, texts[start : start + DOCS_AT_ONCE]))
                words += n_words
                sizes += map(len, found)
                owner = np.repeat(np.arange(len(found)), [len(f) for f in found])
                both, count = np.unique(owner * len(gains) + np.concatenate(found), return_counts=True)
                planes = bit_planes(*np.divmod(both, len(gains)), count, len(found), len(gains))
                total += weights(planes, gain_planes).tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(c, pa.int64()) for c in (words, sizes, total))],
                names=["id", "n_words", "n_features", "weight"],
            )

    rows = _texts(docs, text_column, F.col(id_column).alias("id"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(weigh, f"id {kind}, n_words long, n_features long, weight long").withColumnRenamed(
        "id", id_column
    )


def id_noise(doc_id: Column, seed: str) -> Column:
    """Gumbel noise times 1000, rounded down, that depends on the seed and the id only."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    number = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((number + 0.5) / 4294967296.0)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    seed: str = "2024",
    buckets: int = BUCKETS,
    run: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, in
    proportion to how much they look like the texts of ``target``.

    Features are runs of one to ``run`` words. Returns one row per row of ``docs``:
    the id column, ``n_features``, ``weight``, ``score`` and ``rank``, which counts
    the drawn documents from the highest score down and is null for all others.
    Equal scores go by id, a null id last; rows that are equal in both have ranks of
    their own. Null and empty texts have no features and are never drawn. An empty
    target or corpus works like one in which no word stands out.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "resample")
    corpus = bucket_totals(docs, text_column, buckets, run)
    gains = bucket_gains(corpus, bucket_totals(target, text_column, buckets, run))
    weighed = importance_weights(docs, gains, run, id_column, text_column).withColumnRenamed(id_column, "id")
    weighed = saved(spark, weighed.withColumn("score", F.col("weight") + id_noise(F.col("id"), seed)), f"{folder}/weights")

    # Sorted in ranges over all tasks; a row's rank is its place in its range after all earlier ranges.
    fits = F.col("n_words") >= min_words
    ordered = weighed.orderBy(fits.desc(), F.desc("score"), F.asc_nulls_last("id"))
    place = F.monotonically_increasing_id()
    ordered = ordered.withColumns({"part": F.shiftright(place, 33), "place": place.bitwiseAND((1 << 33) - 1)})
    ordered = saved(spark, ordered, f"{folder}/ordered")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy("part").agg(F.count("*").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    drawn = weighed.where(fits).count() * percent // 100
    rank = F.col("before") + F.col("place") + 1
    return ordered.join(F.broadcast(parts), "part").select(
        F.col("id").alias(id_column), "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank")
    )
