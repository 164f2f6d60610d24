"""One whole row per key under an explicit order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    nulls_last: bool = True,
) -> DataFrame:
    """Keep, for each key, the row that sorts first by ``order`` (ascending,
    NULLs last unless ``nulls_last`` is false); remaining ties are broken by
    the other columns so the result is deterministic.

    Written as a ``min`` over a struct instead of a window: the aggregate
    combines map-side, so a key holding a large share of the rows reaches the
    shuffle as one partial row per input partition instead of as all of its
    rows in one task.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    sort_fields = []
    for i, c in enumerate(list(order) + rest):
        null_flag = F.col(c).isNull() if nulls_last else F.col(c).isNotNull()
        sort_fields += [null_flag.alias(f"n{i}"), F.col(c).alias(f"v{i}")]
    payload = F.struct(*[F.col(c).alias(c) for c in df.columns if c not in keys])
    best = (
        df.groupBy(*keys)
        .agg(F.min_by(payload, F.struct(*sort_fields)).alias("_row"))
    )
    return best.select(*keys, "_row.*").select(*df.columns)
