"""Attributes as they were on each day, erasure of deleted accounts, gated publishing."""

from __future__ import annotations

import datetime as dt

import pytest

from revlake.plans import jobs
from revlake.reference_sql import reference_sql
from revlake.sources.sinks import read_table
from tests.conftest import compare_with_sql, table_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_erasure_report_matches_reference_sql(spark, scale):
    folder = table_dir(scale)
    compare_with_sql(jobs.account_erasure(spark, folder), reference_sql()["account_erasure"], folder)
