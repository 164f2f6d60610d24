"""Reruns and restarts of the writing jobs, and the display layout."""

from __future__ import annotations

import os
import tempfile

import pytest

from claimkit.plans import enrich, jobs
from claimkit.sources import sinks
from claimkit.sources.snapshots import SnapshotCatalog
from claimkit.specs import DISPLAY_HEADERS, REPORT_COLUMNS


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("family", ["PA", "RD", "RJ", "SP"])
def test_display_projection_uses_every_report_column_once(spark, family):
    headers = DISPLAY_HEADERS[family]
    assert sorted(headers) == sorted(REPORT_COLUMNS[family])
    empty = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in REPORT_COLUMNS[family]))
    assert sinks.display_projection(empty, family).columns == list(headers.values())
