"""Continuous landing of compressed claim files as they are published.

The publisher sends files again. Each file is decoded once, at its first arrival; the
stream remembers the names it has seen and forgets them after a while, so its state does
not grow for ever. The file sink's log and the checkpoint let a restart go on at the
first batch that was not committed: no row is lost or doubled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from ..sources.catalog import file_month, file_state, file_type
from ..sources.dbc import decode_claim_files

RAW_FILE_SCHEMA = StructType([StructField("file_name", StringType()), StructField("content", BinaryType())])
PARTITIONS = ("status", "uf", "ym")
LANDED, QUARANTINED = "landed", "quarantined"


def stream_land_files(
    spark: SparkSession,
    source: str,
    family: str,
    columns: Sequence[str],
    target: str,
    checkpoint: str,
    forget_after: str = "90 days",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start landing the family's claim files.

    ``source`` is a folder or path pattern of arriving Parquet files with ``file_name``
    and ``content``. Files whose name is no claim file of the family with a valid month
    are left out. A name that comes again within ``forget_after`` is ignored, whatever it
    holds; equal records within a file all stay. Read the result with ``landed_rows`` and
    ``unreadable_files``. Both are partitions of one table, so no file is decoded twice.
    """
    reader = spark.readStream.schema(RAW_FILE_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.parquet(source)
    files = files.filter((file_type("file_name") == family) & file_month("file_name").isNotNull())
    first = (
        files.withColumn("arrived", F.current_timestamp())
        .withWatermark("arrived", forget_after)
        .dropDuplicatesWithinWatermark(["file_name"])
    )
    decoded = decode_claim_files(first.select(F.col("file_name").alias("path"), "content"), columns)
    rows = decoded.select(
        F.when(F.col("problem").isNull(), LANDED).otherwise(QUARANTINED).alias("status"),
        file_state("source_file").alias("uf"),
        file_month("source_file").alias("ym"),
        "source_file",
        *[F.nullif(F.trim(c), F.lit("")).alias(c) for c in columns],
        "problem",
    )
    writer = rows.writeStream.format("parquet").outputMode("append").partitionBy(*PARTITIONS)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(target)


def _read(spark: SparkSession, target: str, columns: Sequence[str], status: str) -> DataFrame:
    names = [*PARTITIONS, "source_file", *columns, "problem"]
    schema = StructType([StructField(name, StringType()) for name in names])
    return spark.read.schema(schema).parquet(target).filter(F.col("status") == status).drop("status")


def landed_rows(spark: SparkSession, target: str, columns: Sequence[str]) -> DataFrame:
    """``uf, ym, source_file`` and the columns of every record that was landed."""
    return _read(spark, target, columns, LANDED).drop("problem")


def unreadable_files(spark: SparkSession, target: str) -> DataFrame:
    """``uf, ym, source_file, problem``: files that were empty or broke off."""
    return _read(spark, target, [], QUARANTINED)
