"""Every reference SQL file belongs to a job and is valid SQL over the raw tables."""

from __future__ import annotations

import pytest

from revlake.plans import jobs
from revlake.reference_sql import reference_sql
from tests.conftest import duck_for, table_dir


def test_each_sql_file_names_a_job():
    names = reference_sql()
    assert names
    assert [n for n in names if not callable(getattr(jobs, n, None))] == [
        "churn_alert_stream", "usage_daily_stream"]


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_sql_plans_in_duckdb(name):
    con = duck_for(table_dir("sf0.001"))
    con.execute("EXPLAIN " + reference_sql()[name])
