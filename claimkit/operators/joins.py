"""Lookups that attach dimension columns to claims without moving the claims.

Claims are the only large input. Every lookup here is a left join whose
right side is a dimension that is materialised once, measured, and
broadcast only when the measurement is under a bound; above the bound the
join falls back to a shuffle join that adaptive execution can split when a
key is skewed. Either way each input row yields exactly one output row,
because every dimension is unique on its join key.

Versioned dimensions (procedures, diagnoses, occupations, one snapshot per
month) are compacted to validity intervals before they are joined: one row
per run of consecutive snapshot months in which a code kept the same
values. A claim then matches on code plus ``interval_start <= month <=
interval_end``. This is exactly the per-month lookup (a month that is not a
snapshot month lies in no run), but the broadcast side grows with the
number of label changes instead of with months times codes.
"""

from __future__ import annotations

import itertools
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from ..functions.calendar import month_index

log = logging.getLogger(__name__)

# Broadcast bounds. A dimension above either bound is joined with a shuffle.
MAX_BROADCAST_ROWS = 5_000_000
MAX_BROADCAST_BYTES = 256 * 1024 * 1024

_ids = itertools.count()


# Month indexes of the years 0 and 9999: no month text lies beyond them.
FIRST_MONTH, LAST_MONTH = 0, 9999 * 12 + 11


@dataclass
class Lookup:
    """A dimension made ready for joins: persisted, counted and sized.

    ``side()`` returns the DataFrame to put on the right of a join, with a
    broadcast hint only when both the row count and the measured payload are
    under the bounds.
    """

    df: DataFrame
    rows: int
    bytes: int
    broadcast: bool

    def side(self) -> DataFrame:
        return F.broadcast(self.df) if self.broadcast else self.df

    def release(self) -> None:
        self.df.unpersist()


def _payload_bytes(df: DataFrame) -> Column:
    parts = []
    for f in df.schema.fields:
        if isinstance(f.dataType, StringType):
            parts.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)).cast("long"))
        elif isinstance(f.dataType, NumericType):
            parts.append(F.lit(8).cast("long"))
        else:
            parts.append(F.lit(16).cast("long"))
    total = parts[0] if parts else F.lit(0).cast("long")
    for p in parts[1:]:
        total = total + p
    return F.sum(total + F.lit(16))


def prepare_lookup(
    df: DataFrame,
    name: str = "dimension",
    max_rows: int = MAX_BROADCAST_ROWS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> Lookup:
    """Persist a dimension and measure it in one pass (rows and payload bytes)."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    row = df.agg(F.count(F.lit(1)).alias("n"), _payload_bytes(df).alias("b")).first()
    rows, size = int(row["n"]), int(row["b"] or 0)
    small = rows <= max_rows and size <= max_bytes
    log.info("lookup %s: %d rows, ~%d bytes, broadcast=%s", name, rows, size, small)
    return Lookup(df=df, rows=rows, bytes=size, broadcast=small)


def as_lookup(dim: DataFrame | Lookup, name: str = "dimension") -> Lookup:
    return dim if isinstance(dim, Lookup) else prepare_lookup(dim, name)


def lookup_join(
    facts: DataFrame,
    dim: DataFrame | Lookup,
    on: Sequence[tuple[str | Column, str]],
    columns: Mapping[str, str],
) -> DataFrame:
    """Left join ``facts`` to a dimension unique on its key.

    ``on`` pairs a fact column (or expression) with a dimension key column;
    ``columns`` maps dimension columns to the names they get in the output.
    """
    lk = as_lookup(dim)
    tag = f"_j{next(_ids)}_"
    right = lk.side().select(
        *[F.col(k).alias(tag + k) for _, k in on],
        *[F.col(c).alias(tag + "v_" + c) for c in columns],
    )
    left = facts
    conds = []
    for i, (fact_side, key) in enumerate(on):
        name = f"{tag}fk{i}"
        left = left.withColumn(name, F.col(fact_side) if isinstance(fact_side, str) else fact_side)
        conds.append(F.col(name) == F.col(tag + key))
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    joined = left.join(right, cond, "left")
    keep = [c for c in facts.columns if c not in columns.values()]
    return joined.select(
        *keep, *[F.col(tag + "v_" + c).alias(out) for c, out in columns.items()]
    )


def compact_versions(
    dim: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    version: str = "version",
) -> DataFrame:
    """Turn a monthly dimension (one row per key and yyyyMM version) into
    validity intervals: ``keys, first_month, last_month, values`` where the
    months are indexes (year * 12 + month - 1) and every month of the run is a
    snapshot month holding the key with these same values."""
    idx = month_index(version)
    vals = F.struct(*[F.col(v) for v in values])
    w = Window.partitionBy(*keys).orderBy("_idx")
    starts = (
        dim.select(*keys, *values, idx.alias("_idx"))
        .filter(F.col("_idx").isNotNull())
        .withColumn("_vals", vals)
        .withColumn(
            "_new",
            (
                F.lag("_idx").over(w).isNull()
                | (F.col("_idx") != F.lag("_idx").over(w) + 1)
                | ~F.col("_vals").eqNullSafe(F.lag("_vals").over(w))
            ).cast("int"),
        )
        .withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    )
    return (
        starts.groupBy(*keys, "_run")
        .agg(
            F.min("_idx").alias("first_month"),
            F.max("_idx").alias("last_month"),
            F.min("_vals").alias("_vals"),
        )
        .select(*keys, "first_month", "last_month", *[F.col(f"_vals.{v}").alias(v) for v in values])
    )


def nearest_versions(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Widen the intervals of ``compact_versions`` so that together they cover every
    month: a month between two intervals of a key goes to the nearer one, at a tie to
    the earlier, and months before the first or after the last go to that. The months
    that the interval really holds stay as ``held_from`` and ``held_to``."""
    w = Window.partitionBy(*keys).orderBy("first_month")
    before = F.floor((F.lag("last_month").over(w) + F.col("first_month")) / 2) + 1
    after = F.floor((F.col("last_month") + F.lead("first_month").over(w)) / 2)
    bounds = {
        "held_from": F.col("first_month"),
        "held_to": F.col("last_month"),
        "first_month": F.coalesce(before, F.lit(FIRST_MONTH)).cast("int"),
        "last_month": F.coalesce(after, F.lit(LAST_MONTH)).cast("int"),
    }
    others = [c for c in intervals.columns if c not in bounds]
    return intervals.select(*others, *[c.alias(name) for name, c in bounds.items()])


def versioned_join(
    facts: DataFrame,
    intervals: DataFrame | Lookup,
    code: str | Column,
    month: str | Column,
    columns: Mapping[str, str],
    key: str = "code",
    month_is_index: bool = False,
) -> DataFrame:
    """Left join on code and exact snapshot month against compacted
    intervals (see ``compact_versions``). ``month`` must be yyyyMM text (any
    other text matches nothing), or, with ``month_is_index``, a month index
    already computed with ``month_index`` so that several lookups on the same
    month share one computation."""
    lk = as_lookup(intervals)
    tag = f"_v{next(_ids)}_"
    right = lk.side().select(
        F.col(key).alias(tag + "k"),
        F.col("first_month").alias(tag + "lo"),
        F.col("last_month").alias(tag + "hi"),
        *[F.col(c).alias(tag + "v_" + c) for c in columns],
    )
    code_col = F.col(code) if isinstance(code, str) else code
    month_col = F.col(month) if isinstance(month, str) else month
    left = facts.withColumn(tag + "fk", code_col).withColumn(
        tag + "fm", month_col if month_is_index else month_index(month_col)
    )
    cond = (
        (F.col(tag + "fk") == F.col(tag + "k"))
        & (F.col(tag + "fm") >= F.col(tag + "lo"))
        & (F.col(tag + "fm") <= F.col(tag + "hi"))
    )
    joined = left.join(right, cond, "left")
    keep = [c for c in facts.columns if c not in columns.values()]
    return joined.select(
        *keep, *[F.col(tag + "v_" + c).alias(out) for c, out in columns.items()]
    )
