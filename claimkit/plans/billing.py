"""Checks and estimates on what outpatient claims were paid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import month_index, valid_month
from ..functions.cleaning import parse_money, parse_quantity
from ..operators.joins import compact_versions, prepare_lookup, versioned_join
from ..sources.snapshots import SnapshotCatalog, scan_fixed_width

MONEY = "decimal(28,2)"


def _months_since_zero(ym: str) -> int:
    return int(ym[:4]) * 12 + int(ym[4:]) - 1


def forecast_late_billing(outpatient: DataFrame, first: str, last: str) -> DataFrame:
    """What each service month will have cost once late bills are in.

    Of the months that were billed for at least ``d`` months by ``last``, the value
    billed within ``d`` months over that within ``d - 1`` tells how much a month still
    grows at that age (a chain-ladder estimate). A younger month's value is carried on
    by the growth it has not seen yet. Claims count if they were for and processed in a
    month from ``first`` to ``last``, in this order; values that cannot be read add
    nothing.

    The claims are read once and summed up by service month and delay. What follows
    works on those sums, whose number depends on the window alone.
    """
    span = _months_since_zero(last) - _months_since_zero(first)
    rows = outpatient.select(
        valid_month(F.trim("PA_CMP")).alias("service_ym"),
        month_index(F.trim("PA_CMP")).alias("served"),
        month_index(F.trim("PA_MVM")).alias("billed"),
        parse_money("PA_VALAPR").alias("value"),
    ).filter(
        (F.col("served") >= _months_since_zero(first))
        & (F.col("billed") >= F.col("served"))
        & (F.col("billed") <= _months_since_zero(last))
    )
    sums = rows.groupBy("service_ym", "served", (F.col("billed") - F.col("served")).alias("delay")).agg(
        F.coalesce(F.sum("value"), F.lit(0)).cast(MONEY).alias("value")
    )
    age = F.lit(_months_since_zero(last)) - F.col("served")

    def steps(start: Column, end: Column | int) -> Column:
        every = F.sequence(F.lit(1), F.lit(max(span, 1)))
        return F.filter(every, lambda d: (d >= start) & (d <= end) & (d <= span))

    # A value billed after ``delay`` months is part of every later step's total, and of
    # what that step started from unless it came with the step itself.
    grown = sums.select("delay", "value", F.explode(steps(F.col("delay"), age)).alias("step"))
    before = F.sum(F.when(F.col("delay") < F.col("step"), F.col("value")))
    growth = grown.groupBy("step").agg(
        F.when(before != 0, F.sum("value").cast("double") / before.cast("double")).alias("growth")
    )
    months = sums.groupBy("service_ym", age.alias("age")).agg(F.sum("value").cast(MONEY).alias("billed_value"))
    ahead = months.withColumn("step", F.explode_outer(steps(F.col("age") + 1, span))).join(growth, "step", "left")
    # Factors are multiplied in the order of their steps, so that reruns agree to the last bit.
    factors = F.array_sort(F.collect_list(F.struct("step", F.coalesce("growth", F.lit(1.0)).alias("growth"))))
    expected = F.col("billed_value").cast("double") * F.aggregate(
        "factors", F.lit(1.0), lambda done, f: done * f["growth"]
    )
    return (
        ahead.groupBy("service_ym", "billed_value")
        .agg(factors.alias("factors"))
        .select("service_ym", "billed_value", expected.alias("expected_value"))
        .withColumn(
            "completeness",
            F.when(F.col("expected_value") != 0, F.col("billed_value").cast("double") / F.col("expected_value")),
        )
    )


def outpatient_tariffs(lines: DataFrame, catalog: SnapshotCatalog | None = None) -> DataFrame:
    """The official price of each procedure in cents, as validity intervals keyed by
    ``code`` (see ``compact_versions``). Prices that are no whole number are left out."""
    table = scan_fixed_width(lines, "tb_procedimento", catalog=catalog, keep_line_no=True)
    prices = table.groupBy("version", F.col("CO_PROCEDIMENTO").alias("code")).agg(
        F.min_by("VL_SA", "line_no").alias("price")
    )
    cents = F.when(F.col("price").rlike(r"^[0-9]+\z"), F.col("price").try_cast("decimal(12,0)"))
    prices = prices.select("version", "code", cents.alias("cents")).filter(F.col("cents").isNotNull())
    return compact_versions(prices, ["code"], ["cents"])


def audit_outpatient_tariffs(outpatient: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Per establishment and processing month, what its lines were paid above and below
    the official price of their service month.

    Each line is compared by itself, so a line paid too much never hides one paid too
    little. Lines without a price, a readable quantity or a readable value only count in
    ``lines``. Prices are looked up next to the claims; only sums are shuffled, also for
    an establishment with very many lines.
    """
    priced = versioned_join(
        outpatient.select("PA_CODUNI", "PA_MVM", "PA_CMP", "PA_PROC_ID", "PA_QTDAPR", "PA_VALAPR"),
        prepare_lookup(tariffs, "outpatient tariffs"),
        "PA_PROC_ID",
        "PA_CMP",
        {"cents": "cents"},
    )
    quantity = parse_quantity("PA_QTDAPR").cast("decimal(19,0)")
    expected = (quantity * F.col("cents") * F.lit("0.01").cast("decimal(2,2)")).cast("decimal(34,2)")
    lines = priced.select("PA_CODUNI", "PA_MVM", parse_money("PA_VALAPR").alias("paid"), expected.alias("expected"))
    both = F.col("paid").isNotNull() & F.col("expected").isNotNull()
    difference = F.col("paid") - F.col("expected")
    measures = {
        "paid_value": F.when(both, F.col("paid")),
        "expected_value": F.when(both, F.col("expected")),
        "overpaid_value": F.when(difference > 0, difference),
        "underpaid_value": F.when(difference < 0, -difference),
    }
    return lines.groupBy("PA_CODUNI", "PA_MVM").agg(
        F.count("*").alias("lines"),
        F.count_if(both).alias("priced_lines"),
        *[F.coalesce(F.sum(value), F.lit(0)).cast(MONEY).alias(name) for name, value in measures.items()],
    )
