"""Reading the input tables: one Parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "outpatient_production",
    "approved_admissions",
    "rejected_admissions",
    "professional_services",
    "code_table_lines",
    "municipalities",
    "establishment_registry",
    "establishment_names",
    "file_listing",
    "raw_claim_files",
    "raw_code_archives",
)

# Claim table of each family.
FAMILY_TABLES = {
    "PA": "outpatient_production",
    "RD": "approved_admissions",
    "RJ": "rejected_admissions",
    "SP": "professional_services",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet dataset ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_current_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The same, as the files are now: what an earlier run of a long session has
    cached of them is not used again."""
    spark.catalog.refreshByPath(table_path(folder, name))
    return read_table(spark, folder, name)


def stream_glob(folder: str, name: str) -> str:
    """A path pattern that a streaming file source can watch for the table:
    file sources need a pattern or folder, not a single file path."""
    return f"{folder.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"
