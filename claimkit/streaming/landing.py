"""Continuous landing of claim rows as they arrive.

Arriving claim files are read with Structured Streaming's file source and
appended to the partitioned staging table through the file sink, which
records every committed batch in its own log: with the checkpoint, a
restart after a stop resumes at the first uncommitted batch, so rows are
neither lost nor doubled. Rows whose file name does not parse go to a
quarantine table by a second query over the same source.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..sources.landing import require_columns, tag_files

# Rows that one task sorts by partition before it writes them, as bytes of the
# compressed shuffle. In memory they take about twenty times as much.
SORTED_BYTES = "16m"


@dataclass
class LandingStreams:
    landed: StreamingQuery
    quarantined: StreamingQuery

    def await_termination(self) -> None:
        self.landed.awaitTermination()
        self.quarantined.awaitTermination()

    def stop(self) -> None:
        self.landed.stop()
        self.quarantined.stop()


@contextmanager
def sorted_in_parts(spark: SparkSession) -> Iterator[None]:
    """Queries started inside deal rebalanced rows out in parts of ``SORTED_BYTES``. A
    query keeps the settings of its start, so the session gets its own back at once."""
    wanted = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": SORTED_BYTES,
    }
    before = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def stream_land(
    spark: SparkSession,
    source: str,
    schema: StructType,
    family: str,
    target: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> LandingStreams:
    """Start the landing queries. ``source`` is a folder or path pattern of
    arriving Parquet files; with ``available_now`` the queries process what
    is there and stop, otherwise they keep running."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(source)
    require_columns(rows, family)
    tagged = tag_files(rows, family)

    def start(df, path: str, name: str, partition_by: list[str]) -> StreamingQuery:
        writer = (
            df.writeStream.format("parquet")
            .outputMode("append")
            .option("checkpointLocation", f"{checkpoint}/{name}")
        )
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start(path)

    # The file sink sorts each task's rows by partition. Without the shuffle, a task
    # would hold all rows of its part of a file, which grows with the files.
    named = tagged.filter(F.col("ym").isNotNull()).hint("rebalance", "uf", "ym")
    with sorted_in_parts(spark):
        landed = start(named, target, "landed", ["uf", "ym"])
    quarantined = start(tagged.filter(F.col("ym").isNull()).drop("uf", "ym"), quarantine, "quarantine", [])
    return LandingStreams(landed=landed, quarantined=quarantined)
