"""Regions formed by where most people of each place go."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_folder


def connected_by_destination(links: DataFrame) -> DataFrame:
    """Groups of places that are connected when every place has one destination.

    ``links`` holds ``place``, unique, and its ``destination`` (itself, if it leads
    nowhere); every destination is a place too. Returns ``place`` and ``region``, the
    smallest place of its group.

    With one way out of each place, every group has exactly one circle in which all its
    ways end. Each turn doubles the steps that are looked ahead, so a chain of n places
    takes log n turns. Once the places that are reached get no fewer, all lie on circles,
    and the smallest place of its circle names the group. Each turn is written to the
    shared folder, which cuts the lineage.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "regions")

    def written(ways: DataFrame, turn: int) -> tuple[DataFrame, int, int]:
        ways.write.parquet(f"{folder}/{turn}")
        ways = spark.read.parquet(f"{folder}/{turn}")
        return ways, *ways.agg(F.count_distinct("far"), F.count_if("lowered")).first()

    # ``least`` is the smallest place on the way to ``far``, without ``far`` itself.
    start = links.select("place", F.col("destination").alias("far"), F.col("place").alias("least"), F.lit(True).alias("lowered"))
    turn = 0
    ways, reached, lowered = written(start, turn)
    while True:
        turn += 1
        onward = ways.select(F.col("place").alias("far"), F.col("far").alias("farther"), F.col("least").alias("then"))
        longer = ways.join(onward, "far").select(
            "place",
            F.col("farther").alias("far"),
            F.least("least", "then").alias("least"),
            (F.col("then") < F.col("least")).alias("lowered"),
        )
        before = reached
        ways, reached, lowered = written(longer, turn)
        if reached == before and not lowered:
            break
    circles = ways.select(F.col("place").alias("far"), F.col("least").alias("circle"))
    members = ways.select("place", "far").join(circles, "far").select("place", "circle")
    names = members.groupBy("circle").agg(F.min("place").alias("region"))
    return members.join(names, "circle").select("place", "region")


def care_regions(flows: DataFrame) -> DataFrame:
    """Group municipalities by where their residents are admitted.

    ``flows`` counts ``admissions`` by ``residence`` and ``provider``, one row each. A
    municipality belongs with the one that takes most of its residents (the smallest
    code at a tie). Returns a row per municipality that is a residence or such a
    destination, with its region, the region's size, and how many of its residents'
    admissions stayed within the region.
    """
    best = F.min(F.struct((-F.col("admissions")).alias("order"), "provider"))["provider"]
    totals = flows.groupBy("residence").agg(best.alias("main_destination"), F.sum("admissions").alias("admissions"))
    ways = totals.select(F.col("residence").alias("place"), F.col("main_destination").alias("destination"))
    ends = ways.select(F.col("destination").alias("place")).distinct().join(ways, "place", "left_anti")
    regions = connected_by_destination(ways.unionByName(ends.withColumn("destination", F.col("place"))))
    sizes = regions.groupBy("region").agg(F.count("*").alias("region_size"))
    home = regions.toDF("residence", "region")
    inside = (
        flows.join(home, "residence")
        .join(regions.toDF("provider", "region"), ["provider", "region"])
        .groupBy("residence")
        .agg(F.sum("admissions").alias("admissions_in_region"))
    )
    return (
        home.join(sizes, "region")
        .join(totals, "residence", "left")
        .join(inside, "residence", "left")
        .select(
            F.col("residence").alias("municipality_code"),
            "main_destination",
            "region",
            "region_size",
            F.coalesce("admissions", F.lit(0)).cast("bigint").alias("admissions"),
            F.coalesce("admissions_in_region", F.lit(0)).cast("bigint").alias("admissions_in_region"),
        )
    )
