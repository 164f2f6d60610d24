"""Report sinks: Brazilian-format CSV folders and partitioned Parquet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, StringType, StructField, StructType

from ..specs import DISPLAY_HEADERS

CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def csv_value(c: Column, data_type) -> Column:
    """The text a report value is written as: decimals with a decimal comma
    (12.50 -> 12,50), dates as yyyy-MM-dd, everything else as text."""
    if isinstance(data_type, DecimalType):
        return F.translate(c.cast("string"), ".", ",")
    if isinstance(data_type, DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(data_type, StringType):
        return c
    return c.cast("string")


def rendered_field(text: Column) -> Column:
    """The field exactly as the CSV writer puts it in the file: NULL is an
    empty field; an empty text is ``""``; text holding ';', '"' or a line
    break is quoted with inner quotes doubled (the writer turns carriage
    returns inside quotes into line feeds); other text is written as it is."""
    quoted = F.concat(
        F.lit('"'),
        F.regexp_replace(F.regexp_replace(text, "\r\n?", "\n"), '"', '""'),
        F.lit('"'),
    )
    return (
        F.when(text.isNull(), F.lit(""))
        .when(text == "", F.lit('""'))
        .when(text.rlike('[;"\r\n]'), quoted)
        .otherwise(text)
    )


def display_projection(report: DataFrame, family: str) -> DataFrame:
    """Rename and order a report's columns into the published layout. The
    headers contain '/', '.' and spaces, so this runs last."""
    return report.select(*[F.col(c).alias(header) for c, header in DISPLAY_HEADERS[family].items()])


def csv_frame(report: DataFrame, family: str) -> DataFrame:
    """The report in the published layout with every value as its CSV text."""
    texts = report.select(*[csv_value(F.col(f.name), f.dataType).alias(f.name) for f in report.schema])
    return display_projection(texts, family)


def write_report_csv(report: DataFrame, family: str, path: str) -> bool:
    """Write a report as a folder of ';'-separated CSV parts with a header of
    display names, NULL as an empty field and decimal commas. Nothing is
    written when the report is empty (one probe that stops at the first
    row). An existing ``path`` is an error: nothing is ever replaced.
    Returns whether anything was written."""
    if report.isEmpty():
        return False
    csv_frame(report, family).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return True


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: list[str],
    max_records_per_file: int = 5_000_000,
    replace_partitions: bool = True,
) -> None:
    """Parquet partitioned by ``partition_by``. With ``replace_partitions``
    the partitions this write produces replace their earlier contents and
    no other partition is touched (dynamic overwrite, committed at the end
    of the job); otherwise rows are only added. Rows of a partition are brought
    together before the write, so input that mixes partitions does not give many
    small files; adaptive execution still deals a large partition to several tasks."""
    writer = df.hint("rebalance", *partition_by).sortWithinPartitions(*partition_by).write.option("maxRecordsPerFile", max_records_per_file)
    if replace_partitions:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.partitionBy(*partition_by).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: StructType, partition_by: list[str]) -> DataFrame:
    """Read a table written by ``write_partitioned`` with its partition
    columns as text (``ym`` stays ``202101``, never the number), in front."""
    fields = [StructField(c, StringType()) for c in partition_by]
    fields += [f for f in schema.fields if f.name not in partition_by]
    df = spark.read.schema(StructType(fields)).parquet(path)
    return df.select(*partition_by, *[f.name for f in schema.fields if f.name not in partition_by])
