"""Building the whole warehouse: stage, write the marts, run the data tests.

The marts are written first and the data tests then read them back, so the
tests check what was stored and never recompute a mart. Each table is
replaced as a whole, which makes the build safe to rerun, including after a
run that stopped part way: the rerun rewrites every mart from the raw
tables and leaves the same result as one clean run. Failing data tests are
reported, never raised.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.functions import surrogate_key
from revlake.plans.quality import checks
from revlake.plans.warehouse import marts, staging
from revlake.sources.raw import RawTables
from revlake.sources.sinks import publish_views, read_table, store_tables, write_table
from revlake.sources.versions import publish

MART_NAMES = [
    "account_dim", "subscription_dim", "revenue_fct", "feature_usage_fct",
    "support_tickets_fct", "churn_events_fct", "account_activity_fct",
]


def staged_tables(raw: RawTables) -> dict[str, DataFrame]:
    """The five staging models by view name."""
    return {
        "stg_accounts": staging.stg_accounts(raw.accounts),
        "stg_subscriptions": staging.stg_subscriptions(raw.subscriptions),
        "stg_feature_usage": staging.stg_feature_usage(raw.feature_usage),
        "stg_support_tickets": staging.stg_support_tickets(raw.support_tickets),
        "stg_churn_events": staging.stg_churn_events(raw.churn_events),
    }


def mart_frames(raw: RawTables, as_of: dt.date | str | None = None) -> dict[str, DataFrame]:
    return {
        "account_dim": marts.account_dim(raw.accounts),
        "subscription_dim": marts.subscription_dim(raw.subscriptions),
        "revenue_fct": marts.revenue_fct(raw.accounts, raw.subscriptions, as_of),
        "feature_usage_fct": marts.feature_usage_fct(raw.subscriptions, raw.feature_usage),
        "support_tickets_fct": marts.support_tickets_fct(raw.accounts, raw.support_tickets),
        "churn_events_fct": marts.churn_events_fct(raw.accounts, raw.churn_events),
        "account_activity_fct": marts.account_activity_fct(
            raw.accounts, raw.subscriptions, raw.feature_usage, raw.support_tickets,
            raw.churn_events),
    }


def tested_models(raw: RawTables, stored: dict[str, DataFrame],
                  as_of: dt.date | str | None = None) -> dict[str, DataFrame]:
    """The models of the data tests, read from the ``stored`` marts where these hold their rows."""
    return checks.warehouse_models(raw, as_of) | stored | {
        "account_support": stored["support_tickets_fct"],
        "account_churn": stored["churn_events_fct"],
        "subscription_feature_usage": stored["feature_usage_fct"],
        "account_subscriptions": stored["revenue_fct"].withColumn(
            "account_subscription_pk", surrogate_key("account_id", "subscription_id"))}


def build_warehouse(spark: SparkSession, raw: RawTables, target_dir: str,
                    as_of: dt.date | str | None = None, parallel_writes: int = 4) -> DataFrame:
    """Write the seven marts and the data-test report under ``target_dir``.

    Returns one row per mart with its stored row count.
    """
    publish_views(staged_tables(raw))
    stored = store_tables(spark, mart_frames(raw, as_of), f"{target_dir}/marts", parallel_writes)
    write_table(checks.data_quality_suite(tested_models(raw, stored, as_of)), f"{target_dir}/data_quality_report")
    counts = [read_table(spark, f"{target_dir}/marts/{name}").agg(F.count(F.lit(1)).alias("n"))
              .select(F.lit(name).alias("mart"), F.col("n").alias("row_count"))
              for name in MART_NAMES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# The models whose data tests each mart relies on, beside its own.
RELIES_ON = {
    "account_dim": ["accounts"],
    "subscription_dim": ["subscriptions"],
    "revenue_fct": ["accounts", "subscriptions", "account_subscriptions"],
    "feature_usage_fct": ["subscriptions", "stg_feature_usage", "feature_dim",
                          "subscription_feature_usage"],
    "support_tickets_fct": ["accounts", "support_tickets", "account_support"],
    "churn_events_fct": ["accounts", "churn_events", "account_churn"],
    "account_activity_fct": ["accounts", "subscriptions", "stg_feature_usage", "support_tickets",
                             "churn_events"],
}


def publish_tested(spark: SparkSession, raw: RawTables, target_dir: str,
                   as_of: dt.date | str | None = None,
                   warn_only: Collection[tuple[str, str, str]] = ()) -> DataFrame:
    """Build and test the warehouse, then publish the marts whose tests pass.

    New marts are built under ``candidates``. Those without a failed test among
    the ones they rely on become the newest version under ``published`` (see
    ``revlake.sources.versions``); the others leave it as it was. Tests in
    ``warn_only`` (model, column, check) are counted as warnings and hold nothing back.
    """
    built = store_tables(spark, mart_frames(raw, as_of), f"{target_dir}/candidates")
    report = read_table(spark, write_table(checks.data_quality_suite(tested_models(raw, built, as_of), warn_only),
                                           f"{target_dir}/data_quality_report"))
    found = {r.model: r for r in report.groupBy("model").agg(
        F.count_if(F.col("status") == "fail").alias("errors"),
        F.count_if(F.col("status") == "warn").alias("warnings")).collect()}
    rows = []
    for name in MART_NAMES:
        tests = [found[model] for model in [name, *RELIES_ON[name]]]
        errors, warnings = sum(t.errors for t in tests), sum(t.warnings for t in tests)
        if not errors:
            publish(spark, built[name], f"{target_dir}/published/{name}")
        rows.append((name, built[name].count(), errors, warnings, not errors))
    return spark.createDataFrame(rows, "mart string, row_count long, errors long, warnings long, published boolean")
