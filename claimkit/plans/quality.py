"""Data-quality summaries over labelled claims."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..specs import DIAGNOSIS_DEFAULT, UNKNOWN_RESIDENCE_CODE
from .enrich import enrich
from .labels import LabelTables

RESIDENCE_CODE = {"PA": "PA_MUNPCN", "RD": "MUNIC_RES", "RJ": "MUNIC_RES", "SP": "SP_M_PAC"}


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def label_coverage_counts(
    claims: Mapping[str, DataFrame],
    tables: LabelTables,
    start: str,
    end: str,
) -> DataFrame:
    """Per claim family, over its labelled rows whose processing month lies
    in the inclusive range: rows, unresolved procedures (and, for services,
    unresolved secondary procedures), residence code 999999, residence codes
    with no municipality, diagnoses without a label, rows without an
    establishment label. Each family is one global aggregate that combines
    map-side; the four one-row results are stacked."""
    parts = []
    for family, facts in claims.items():
        code = RESIDENCE_CODE[family]
        rows = enrich(family, facts, tables, keep=[code]).filter(
            (F.col("processing_ym") >= start) & (F.col("processing_ym") <= end)
        )
        res = F.col(code)
        secondary = (
            _count_if(F.col("secondary_label").isNull()) if family == "SP" else F.lit(None).cast("bigint")
        )
        parts.append(
            rows.agg(
                F.count(F.lit(1)).alias("rows"),
                _count_if(F.col("procedure_label").isNull()).alias("unresolved_procedure"),
                secondary.alias("secondary_unresolved"),
                _count_if(res == UNKNOWN_RESIDENCE_CODE).alias("residence_unknown"),
                _count_if(
                    res.isNotNull() & (res != UNKNOWN_RESIDENCE_CODE) & F.col("residence_municipality").isNull()
                ).alias("residence_unmatched"),
                _count_if(F.col("diagnosis") == DIAGNOSIS_DEFAULT).alias("diagnosis_unmatched"),
                _count_if(F.col("establishment").isNull()).alias("no_establishment"),
            ).select(F.lit(family).alias("family"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
