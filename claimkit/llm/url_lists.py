"""URL filtering by rules and by a list of hosts held as a Bloom filter cascade.

The first filter encodes the listed keys. Of all other keys of the corpus, those
that it lets through by mistake go into the second filter, the listed keys that
the second one holds by mistake into the third, and so on until a filter makes no
mistake. For every key of the corpus the answer is then exact, and the tasks need
only a few bits per listed key instead of a join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimkit.llm.near_duplicates import saved
from claimkit.session import run_folder

BITS_PER_KEY = 12
HASHES = 4
MAX_LEVELS = 60
MAX_LISTED = 50_000_000
"""Listed keys whose filters (about 1.5 bytes a key) are sent to the tasks."""


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with all its subdomains below a path."""

    action: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
    A-Z lower-cased; empty for a null or a text without ``://``."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty as for the host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of its text and its action, or null."""
    found = F.lit(None).cast("struct<rule string, action string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.action).alias("action"))).otherwise(found)
    return found


def level_hash(key: Column, level: int) -> Column:
    return F.xxhash64(key, F.lit(level))


class Cascade:
    """The filters, each an array of 64-bit words; a key sets bits in one word."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def add(self, keys: DataFrame, count: int) -> None:
        """Encode the column ``key``: one row per word reaches the driver."""
        words = max(1, count * BITS_PER_KEY // 64)
        h = level_hash(F.col("key"), len(self.levels))
        one = F.lit(1).cast("long")
        mask = F.lit(0).cast("long")
        for k in range(HASHES):
            bit = F.shiftrightunsigned(h, 6 * k).bitwiseAND(F.lit(63)).cast("int")
            mask = mask.bitwiseOR(F.call_function("shiftleft", one, bit))
        word = F.pmod(F.shiftright(h, 24), F.lit(words))
        table = keys.select(word.alias("word"), mask.alias("mask")).groupBy("word").agg(F.bit_or("mask").alias("bits"))
        level = np.zeros(words, np.int64)
        for batch in table.toArrow().to_batches():
            level[batch.column("word").to_numpy()] = batch.column("bits").to_numpy()
        self.levels.append(level)

    def depth(self, spark: SparkSession, key: Column) -> Column:
        """How many filters in a row hold the key: odd for a listed one."""
        if not self.levels:
            return F.lit(0)
        levels = spark.sparkContext.broadcast(self.levels)

        @F.pandas_udf("int")
        def held(*hashes: pd.Series) -> pd.Series:
            depth = np.zeros(len(hashes[0]), np.int32)
            inside = np.ones(len(depth), bool)
            for level, column in zip(levels.value, hashes):
                h = column.to_numpy(np.int64)
                mask = np.zeros(len(h), np.int64)
                for k in range(HASHES):
                    mask |= np.int64(1) << ((h >> np.int64(6 * k)) & np.int64(63))
                inside &= (level[(h >> np.int64(24)) % len(level)] & mask) == mask
                depth += inside
            return pd.Series(depth)

        return held(*(level_hash(key, i) for i in range(len(self.levels))))


def build_cascade(keys: DataFrame) -> Cascade:
    """Build the filters from all keys of the corpus: distinct ``key``, ``listed``.

    ``keys`` must be a stored table, since each level reads it again.
    """
    spark = keys.sparkSession
    cascade = Cascade()
    wanted = keys.where("listed")
    while count := wanted.count():
        if len(cascade.levels) == MAX_LEVELS:
            raise RuntimeError("the filters do not come to an end; are the keys distinct?")
        cascade.add(wanted, count)
        built = len(cascade.levels)
        # Keys of the other side that all filters so far hold are the next to encode.
        others = keys.where(~F.col("listed") if built % 2 else F.col("listed"))
        wanted = others.where(cascade.depth(spark, F.col("key")) == built)
    return cascade


def judge_urls(
    pages: DataFrame,
    listed: DataFrame,
    rules: Sequence[Rule],
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Judge every URL by the longest rule that fits, else by the list of hosts.

    ``listed`` has the column ``host``. Returns the id column, ``host``, ``path``,
    ``rule`` (null if none fits) and ``verdict`` (``allow`` or ``block``), one row per
    row of ``pages``. A null or malformed URL has an empty host, which is blocked
    only if the list has it. A list beyond MAX_LISTED is joined instead.
    """
    spark = pages.sparkSession
    url = F.col(url_column).cast("string")
    rows = pages.select(F.col(id_column).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"))
    names = listed.select(F.col("host").alias("key")).where("key is not null").distinct()
    marked = names.withColumn("listed", F.lit(True))
    hosts = rows.select(F.col("host").alias("key")).distinct()
    universe = saved(
        spark,
        hosts.join(marked, "key", "left").select("key", F.coalesce("listed", F.lit(False)).alias("listed")),
        run_folder(spark, "url_lists"),
    )
    if universe.where("listed").count() <= MAX_LISTED:
        blocked = build_cascade(universe).depth(spark, F.col("host")) % 2 == 1
    else:
        rows = rows.join(universe.withColumnRenamed("key", "host"), "host")
        blocked = F.col("listed")
    rows = rows.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules)).withColumn("blocked", blocked)
    return rows.select(
        F.col("id").alias(id_column),
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.action", F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict"),
    )


def noisy_hosts(pages: DataFrame, titles_pass: Column, share: float = 0.15) -> DataFrame:
    """Hosts of which at least this share of the pages has a title that fails."""
    rows = pages.select(url_host(F.col("url")).alias("host"), titles_pass.alias("passes"))
    failed = F.avg(F.when(F.col("passes"), 0.0).otherwise(1.0))
    return rows.groupBy("host").agg(failed.alias("failed")).where(F.col("failed") >= share).select("host")
