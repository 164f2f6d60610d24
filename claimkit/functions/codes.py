"""Column rules for codes: municipality ids, states, procedure hierarchy, labels."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def municipality_code(c: Column | str) -> Column:
    """Cut a 7-digit municipality id (6 digits plus check digit) to the 6-digit
    code the claim files use; any other length passes unchanged."""
    c = _col(c)
    return F.when(F.length(c) == 7, F.substring(c, 1, 6)).otherwise(c)


def municipality_values(values: str | Iterable[str] | None) -> list[str] | None:
    """The same rule for filter arguments: None stays None, a single value
    becomes a one-element list."""
    if values is None:
        return None
    if isinstance(values, str):
        values = [values]
    return [v[:6] if len(v) == 7 else v for v in values]


def state_code(c: Column | str) -> Column:
    """State abbreviation: white space trimmed and upper-cased."""
    return F.upper(F.trim(_col(c)))


def state_of_file(c: Column | str) -> Column:
    """State of a claim or registry file name: characters 3-4."""
    return state_code(F.substring(_col(c), 3, 2))


def procedure_segments(c: Column | str) -> dict[str, Column]:
    """Join segments (characters 1-2, 3-4, 5-6) and label prefixes
    (characters 1-2, 1-4, 1-6) of a 10-character procedure code."""
    c = _col(c)
    return {
        "group_key": F.substring(c, 1, 2),
        "subgroup_key": F.substring(c, 3, 2),
        "form_key": F.substring(c, 5, 2),
        "group_prefix": F.substring(c, 1, 2),
        "subgroup_prefix": F.substring(c, 1, 4),
        "form_prefix": F.substring(c, 1, 6),
    }


def code_label(code: Column | str, name: Column | str) -> Column:
    """'code-name', NULL when either part is NULL (``concat`` keeps NULLs,
    unlike ``concat_ws``)."""
    return F.concat(_col(code), F.lit("-"), _col(name))
