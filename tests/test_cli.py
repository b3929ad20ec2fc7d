"""The command-line runner writes a job's result as Parquet."""

from __future__ import annotations

import tempfile

from revlake.__main__ import available_jobs, main
from revlake.plans import jobs
from revlake.plans.warehouse.marts import AS_OF_SETTING
from tests.conftest import assert_same_rows, table_dir


def test_cli_runs_a_job_and_writes_it(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/kpi_arr"
    main(["kpi_arr", table_dir("sf0.001"), out])
    got = [tuple(r) for r in spark.read.parquet(out).collect()]
    want = [tuple(r) for r in jobs.kpi_arr(spark, table_dir("sf0.001")).collect()]
    assert_same_rows(got, want)


def test_cli_lists_only_table_jobs():
    names = available_jobs()
    assert "account_activity_fct" in names and "warehouse_build" in names
    assert "models_dir" not in names


def test_run_date_reaches_dated_jobs(spark):
    month = lambda: jobs.kpi_logo_churn(spark, table_dir("sf0.001")).agg({"month": "max"}).first()[0]
    latest = month()
    spark.conf.set(AS_OF_SETTING, "2024-06-30")
    try:
        assert month() < latest
    finally:
        spark.conf.unset(AS_OF_SETTING)
