"""Decoding of coded fields and the default labels of the reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..specs import (
    COMPLEXITY_LABELS,
    DIAGNOSIS_DEFAULT,
    RECORD_INSTRUMENT_LABELS,
    SUBFUNDING_FALLBACK_LABELS,
    UNKNOWN_RESIDENCE_CODE,
    UNKNOWN_RESIDENCE_NAME,
    VALUE_TYPE_LABELS,
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode(c: Column | str, labels: Mapping[str, str]) -> Column:
    """Exact-text lookup with no fallback: unknown codes and NULL give NULL."""
    c = _col(c)
    out = None
    for code, label in labels.items():
        out = F.when(c == code, F.lit(label)) if out is None else out.when(c == code, F.lit(label))
    return out


def record_instrument(c: Column | str) -> Column:
    return decode(c, RECORD_INSTRUMENT_LABELS)


def value_type(c: Column | str) -> Column:
    return decode(c, VALUE_TYPE_LABELS)


def complexity(c: Column | str) -> Column:
    return decode(c, COMPLEXITY_LABELS)


def subfunding(rubric_label: Column | str, funding_code: Column | str) -> Column:
    """The rubric label, or when it is NULL a label chosen by funding code."""
    return F.coalesce(_col(rubric_label), decode(funding_code, SUBFUNDING_FALLBACK_LABELS))


def diagnosis_or_default(label: Column | str) -> Column:
    return F.coalesce(_col(label), F.lit(DIAGNOSIS_DEFAULT))


def unknown_residence(code: Column | str, name: Column | str) -> Column:
    """Residence name under the unknown-residence rule: the code 999999 gives
    'Nao informado', a NULL code gives NULL, any other code keeps the name."""
    code = _col(code)
    return (
        F.when(code == UNKNOWN_RESIDENCE_CODE, F.lit(UNKNOWN_RESIDENCE_NAME))
        .when(code.isNotNull(), _col(name))
    )
