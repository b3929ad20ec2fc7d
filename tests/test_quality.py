"""Quality and profiling jobs against their reference SQL, plus operator checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revlake.operators.latest import latest_per_key
from revlake.operators.quality import relationship_violations, unique_violations
from revlake.plans import jobs
from revlake.plans.quality import checks
from revlake.reference_sql import reference_sql
from revlake.sources.raw import load_raw
from tests.conftest import assert_same_rows, compare_with_sql, duck_for, table_dir

QUALITY = ["usage_id_duplicates", "null_profile", "orphan_references",
           "temporal_order_violations", "domain_violations", "raw_validation"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", QUALITY)
def test_quality_job_matches_reference_sql(spark, name, scale):
    folder = table_dir(scale)
    compare_with_sql(getattr(jobs, name)(spark, folder), reference_sql()[name], folder)


def test_usage_dedupe_keeps_latest_delivery(spark):
    folder = table_dir("odd")
    out = jobs.usage_dedupe(spark, folder)
    con = duck_for(folder)
    expected = con.sql("SELECT usage_id, subscription_id, max(ingested_at) FROM feature_usage "
                       "GROUP BY ALL").fetchall()
    got = [tuple(r) for r in out.select("usage_id", "subscription_id", "ingested_at").collect()]
    assert sorted(got) == sorted(expected)
    # Every kept row is a real delivery, unchanged.
    raw = spark.read.parquet(f"{folder}/feature_usage.parquet")
    assert out.exceptAll(raw).count() == 0
    # Idempotent on its own output.
    again = latest_per_key(out, ["usage_id", "subscription_id"], ["ingested_at"])
    assert again.exceptAll(out).count() == 0 and out.exceptAll(again).count() == 0


def test_quality_operators_on_small_rows(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), (None, 4), ("b", 5)],
                               "k string, v int")
    assert [tuple(r) for r in unique_violations(df, "k").collect()] == [("a", 2)]
    parent = spark.createDataFrame([("a",)], "k string")
    orphans = relationship_violations(df, "k", parent, "k")
    assert sorted(r.v for r in orphans.collect()) == [5]


def test_latest_per_key_ties_are_deterministic(spark):
    rows = [("k", 1, "x"), ("k", 1, "y"), ("k", 0, "z"), ("j", None, "n")]
    df = spark.createDataFrame(rows, "key string, t int, payload string")
    out = {r.key: (r.t, r.payload) for r in latest_per_key(df, ["key"], ["t"]).collect()}
    assert out == {"k": (1, "y"), "j": (None, "n")}
    first = {r.key: (r.t, r.payload)
             for r in latest_per_key(df.orderBy(F.rand()), ["key"], ["t"], earliest=True).collect()}
    assert first == {"k": (0, "z"), "j": (None, "n")}


def test_data_quality_suite_against_brute_force(spark):
    from collections import Counter

    from revlake.plans.quality import checks
    from revlake.sources.raw import load_raw

    folder = table_dir("sf0.001")
    models = checks.warehouse_models(load_raw(spark, folder))
    cache = {}

    def column(model, col):
        if (model, col) not in cache:
            cache[(model, col)] = [r[0] for r in models[model].select(col).collect()]
        return cache[(model, col)]

    expected = {}
    for model, col in checks.UNIQUE_KEYS:
        counts = Counter(v for v in column(model, col) if v is not None)
        expected[(model, col, "unique")] = sum(1 for n in counts.values() if n > 1)
    for model, col in checks.UNIQUE_KEYS + checks.NOT_NULL_ONLY:
        expected[(model, col, "not_null")] = sum(1 for v in column(model, col) if v is None)
    for child, col, parent, field in checks.RELATIONSHIPS:
        keys = set(column(parent, field))
        expected[(child, col, "relationships")] = sum(
            1 for v in column(child, col) if v is not None and v not in keys)
    assert len(expected) == 51
    report = jobs.data_quality_suite(spark, folder).collect()
    got = {(r.model, r.column_name, r.check_name): r.failures for r in report}
    assert got == expected
    assert all(r.status == ("pass" if r.failures == 0 else "fail") for r in report)
    # The sample holds a repeated (usage_id, subscription_id) delivery.
    assert got[("stg_feature_usage", "feature_usage_pk", "unique")] >= 1


def test_tests_can_warn_instead_of_fail(spark):
    from revlake.plans.quality import checks
    from revlake.sources.raw import load_raw

    models = checks.tested_columns(checks.warehouse_models(load_raw(spark, table_dir("sf0.001"))))
    repeated = ("stg_feature_usage", "feature_usage_pk", "unique")
    report = checks.data_quality_suite(models, warn_only=[repeated]).collect()
    status = {(r.model, r.column_name, r.check_name): r.status for r in report}
    assert status[repeated] == "warn"
    assert [test for test, s in status.items() if s == "warn"] == [repeated]


def test_only_calculated_models_are_stored_for_the_data_tests(spark, tmp_path):
    models = checks.warehouse_models(load_raw(spark, table_dir("odd")))
    stored = checks.store_tested(spark, models, str(tmp_path))
    assert sorted(p.name for p in tmp_path.iterdir()) == [
        "account_activity_fct", "account_churn", "account_subscriptions", "account_support", "feature_dim", "subscription_feature_usage"]
    assert_same_rows(*[[tuple(r) for r in checks.data_quality_suite(m).collect()] for m in (stored, models)])


def test_hashed_keys_are_compared_as_bytes(spark):
    keys = spark.sql("SELECT md5('a') AS feature_pk UNION ALL SELECT md5('a') UNION ALL SELECT md5('b') UNION ALL SELECT NULL")
    found = checks.with_key_bytes(keys)
    assert [r.n for r in unique_violations(found, "feature_pk").collect()] == [2]
    assert {r.feature_pk and len(r.feature_pk) for r in found.collect()} == {16, None}
