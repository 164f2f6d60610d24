"""Calendar columns derived from billing months and admission dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..specs import MONTH_NAMES

# A billing month written yyyyMM with a month from 01 to 12.
MONTH_PATTERN = r"^[0-9]{4}(0[1-9]|1[0-2])\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def padded_month(year: Column | str, month: Column | str) -> Column:
    """yyyyMM from a year and a month number written with or without its
    leading zero (``7`` -> ``07``). Longer month text is kept as it is."""
    m = _col(month)
    return F.concat(_col(year), F.when(F.length(m) < 2, F.lpad(m, 2, "0")).otherwise(m))


def valid_month(c: Column | str) -> Column:
    """The month text when it is exactly yyyyMM with month 01-12, else NULL."""
    c = _col(c)
    return F.when(c.rlike(MONTH_PATTERN), c)


def month_index(c: Column | str) -> Column:
    """year * 12 + month - 1 of a valid yyyyMM text, else NULL. Consecutive
    months have consecutive indexes."""
    ym = valid_month(c)
    return F.substring(ym, 1, 4).cast("int") * 12 + F.substring(ym, 5, 2).cast("int") - 1


def month_label(month: Column) -> Column:
    """'MM - Name' with the Portuguese month name."""
    labels = F.array(*[F.lit(f"{number:02d} - {name}") for number, name in enumerate(MONTH_NAMES, 1)])
    return F.try_element_at(labels, month)


def month_columns(c: Column | str, prefix: str) -> dict[str, Column]:
    """Calendar of a yyyyMM text (trimmed first): first-day date, year,
    month number, yyyyMM, 'MM-yyyy' and 'MM - Name'. All NULL when the text is
    not a valid month."""
    return calendar_columns(valid_month(F.trim(_col(c))), prefix)


def calendar_columns(ym: Column | str, prefix: str) -> dict[str, Column]:
    """The columns of ``month_columns`` from a text that is a valid month or NULL."""
    ym = _col(ym)
    year = F.substring(ym, 1, 4).cast("int")
    month = F.substring(ym, 5, 2).cast("int")
    return {
        f"{prefix}_date": F.make_date(year, month, F.lit(1)),
        f"{prefix}_year": year,
        f"{prefix}_month": month,
        f"{prefix}_ym": ym,
        f"{prefix}_my": F.concat(F.substring(ym, 5, 2), F.lit("-"), F.substring(ym, 1, 4)),
        f"{prefix}_month_label": month_label(month),
    }


def _digits_int(c: Column) -> Column:
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("int"))


def admission_columns(c: Column | str) -> dict[str, Column]:
    """Admission date (yyyyMMdd) and the parts cut from its raw text, so year
    and month survive an impossible date such as 20220230."""
    c = _col(c)
    return {
        "admission_date": F.when(c.rlike(r"^[0-9]{8}\z"), F.try_to_date(c, "yyyyMMdd")),
        "admission_year": _digits_int(F.substring(c, 1, 4)),
        "admission_month": _digits_int(F.substring(c, 5, 2)),
        "admission_ym": F.substring(c, 1, 6),
        "admission_my": F.concat(F.substring(c, 5, 2), F.lit("-"), F.substring(c, 1, 4)),
    }
