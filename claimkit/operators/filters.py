"""Row filters of the reports."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.codes import municipality_values


def _values(values: str | Iterable[str] | None) -> list[str] | None:
    if values is None:
        return None
    if isinstance(values, str):
        return [values]
    return list(values)


def membership(c: Column | str, values: str | Iterable[str] | None) -> Column | None:
    """Predicate for an optional value list: None means no predicate, one
    value is equality, a list is membership and an empty list matches nothing.
    NULL cells never match."""
    vals = _values(values)
    if vals is None:
        return None
    c = F.col(c) if isinstance(c, str) else c
    if not vals:
        return F.lit(False)
    return c == vals[0] if len(vals) == 1 else c.isin(vals)


def in_municipalities(c: Column | str, values: str | Iterable[str] | None) -> Column | None:
    """Predicate for municipalities given as 6- or 7-digit ids, over a column that
    holds either form. The column itself is compared, not a cut copy of it, so the
    scan can skip what does not begin with a wanted code."""
    codes = municipality_values(values)
    if codes is None:
        return None
    c = F.col(c) if isinstance(c, str) else c
    chosen = [
        c.startswith(code) & F.length(c).isin(6, 7) if len(code) == 6 else (c == code) & (F.length(c) != 7)
        for code in codes
    ]
    return reduce(Column.__or__, chosen) if chosen else F.lit(False)


def optional_filter(df: DataFrame, column: str, values: str | Iterable[str] | None) -> DataFrame:
    """Keep rows whose ``column`` is in ``values``; ``None`` keeps all rows."""
    cond = membership(column, values)
    return df if cond is None else df.filter(cond)


def scope_filter(
    df: DataFrame,
    municipality_column: str,
    establishment_column: str,
    municipalities: str | Iterable[str] | None = None,
    establishments: str | Iterable[str] | None = None,
) -> DataFrame:
    """Either-or scope of the reports, decided once over the whole input.

    The first rule that applies wins: a requested municipality that occurs
    among the provider municipalities (7-digit ids cut to 6) selects by
    municipality only; else a requested establishment selects by
    establishment; else, when neither was given, every row stays; else no row.

    Only when both lists are given does the choice depend on the data; then a
    single existence probe (which stops at its first hit) picks the predicate.
    """
    by_muni = in_municipalities(municipality_column, municipalities)
    by_estab = membership(establishment_column, establishments)
    if by_muni is None and by_estab is None:
        return df
    if by_muni is None:
        return df.filter(by_estab)
    if by_estab is None:
        return df.filter(by_muni)
    if not df.filter(by_muni).isEmpty():
        return df.filter(by_muni)
    return df.filter(by_estab)
