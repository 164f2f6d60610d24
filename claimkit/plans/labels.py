"""The set of lookups a labelling run joins claims to, built once per run.

Each lookup is built on first use, persisted and measured
(``operators.joins.prepare_lookup``), so a run that labels several claim
families, or joins the same dimension twice, reads the code tables once.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import Lookup, compact_versions, nearest_versions, prepare_lookup
from ..sources.snapshots import SnapshotCatalog
from ..specs import PROCEDURE_LABEL_FIELDS, STATE_COUNT
from .dimensions import (
    dim_diagnosis,
    dim_establishment,
    dim_municipality,
    dim_occupation,
    dim_procedure,
)

PROCEDURE_VALUES = tuple(f"procedure_{f}" for f in PROCEDURE_LABEL_FIELDS)


class LabelTables:
    """Lookups built from the code-table lines, the municipality list, the
    establishment registry and the trade names.

    ``listing`` names the published files; the latest registry month needs one
    from each of ``expected_states`` states (None: not checked).
    ``on_incomplete`` says what an incomplete month does to the establishment
    lookup: ``'fail'`` raises, ``'warn'`` logs and labels the establishments
    that are there.
    """

    def __init__(
        self,
        code_table_lines: DataFrame | None = None,
        municipalities: DataFrame | None = None,
        registry: DataFrame | None = None,
        names: DataFrame | None = None,
        listing: DataFrame | None = None,
        expected_states: int | None = STATE_COUNT,
        on_incomplete: str = "fail",
    ) -> None:
        self.code_table_lines = code_table_lines
        self.municipality_records = municipalities
        self.registry = registry
        self.names = names
        self.listing = listing
        self.expected_states = expected_states
        self.on_incomplete = on_incomplete
        self._built: list[Lookup] = []
        self._cached: list[DataFrame] = []

    def _prepare(self, df: DataFrame, name: str) -> Lookup:
        lk = prepare_lookup(df, name)
        self._built.append(lk)
        return lk

    @cached_property
    def catalog(self) -> SnapshotCatalog:
        """Counted archives and layouts of the code-table snapshots."""
        return SnapshotCatalog.build(self.code_table_lines)

    @cached_property
    def snapshot_lines(self) -> DataFrame:
        """The lines of the counted archives, read once and kept for the
        eight code-table slices (a few dozen thousand lines per month, not
        growing with the claims)."""
        counted = sorted(self.catalog.archives.values())
        lines = self.code_table_lines.filter(F.col("archive").isin(counted))
        lines = lines.persist(StorageLevel.MEMORY_AND_DISK)
        self._cached.append(lines)
        return lines

    @cached_property
    def procedure_dimension(self) -> DataFrame:
        return dim_procedure(self.snapshot_lines, self.catalog)

    @cached_property
    def procedures(self) -> Lookup:
        """Procedure labels as validity intervals keyed by ``code``."""
        dim = self.procedure_dimension.withColumnRenamed("procedure_code", "code")
        return self._prepare(compact_versions(dim, ["code"], PROCEDURE_VALUES), "procedures")

    @cached_property
    def nearest_procedures(self) -> Lookup:
        """The same intervals widened to the nearest snapshots, for months that have
        none of their own."""
        return self._prepare(nearest_versions(self.procedures.df, ["code"]), "nearest procedures")

    @cached_property
    def diagnoses(self) -> Lookup:
        return self._prepare(
            compact_versions(dim_diagnosis(self.snapshot_lines, self.catalog), ["code"], ["label"]), "diagnoses"
        )

    @cached_property
    def occupations(self) -> Lookup:
        return self._prepare(
            compact_versions(dim_occupation(self.snapshot_lines, self.catalog), ["code"], ["name", "label"]), "occupations"
        )

    @cached_property
    def municipalities(self) -> Lookup:
        # The list is unique on its 7-digit id, whose last digit is a check
        # digit, so the 6-digit code stays unique.
        dim = dim_municipality(self.municipality_records)
        return self._prepare(dim.filter(F.col("id_municipio").isNotNull()), "municipalities")

    @cached_property
    def establishments(self) -> Lookup:
        return self._prepare(
            dim_establishment(self.registry, self.names, self.listing, self.expected_states, self.on_incomplete),
            "establishments",
        )

    def prepare(self, *names: str) -> LabelTables:
        """Build the named lookups (``procedures``, ``diagnoses``,
        ``occupations``, ``municipalities``, ``establishments``) at once.
        They are independent small jobs, so they are submitted from separate
        driver threads and Spark runs them side by side; the snapshot catalog
        they share is built first."""
        pending = [n for n in names if n not in self.__dict__]
        if not pending:
            return self
        if any(n in ("procedures", "diagnoses", "occupations") for n in pending):
            _ = self.snapshot_lines
        if len(pending) == 1:
            getattr(self, pending[0])
            return self
        with ThreadPoolExecutor(max_workers=len(pending)) as pool:
            for f in [pool.submit(getattr, self, n) for n in pending]:
                f.result()
        return self

    def release(self) -> None:
        """Drop the persisted lookups."""
        for lk in self._built:
            lk.release()
        self._built.clear()
        for df in self._cached:
            df.unpersist()
        self._cached.clear()
