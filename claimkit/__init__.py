"""Spark jobs that turn public health billing records into labelled reports.

Claims (outpatient production, approved and rejected hospital admissions,
professional services) are labelled with the procedure, diagnosis and
occupation names in force in their month, with their geography and their
establishment, and written as partitioned Parquet or Brazilian-format CSV.
"""

__version__ = "0.1.0"
