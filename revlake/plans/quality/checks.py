"""Data-quality jobs over the raw tables and the warehouse models.

The declared data tests of the warehouse become one report with a row per
rule; profiling, orphan, date-order and domain checks become small reports
computed by distributed aggregates, never by pulling rows to the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.functions import key_bytes
from revlake.operators.latest import latest_per_key
from revlake.operators.quality import (
    null_counts,
    relationship_violations,
    rule_count,
    status_of,
    unique_violations,
)
from revlake.plans.warehouse import marts, staging
from revlake.sources.raw import RawTables
from revlake.sources.sinks import store_tables


# --- warehouse data tests ---------------------------------------------------

def warehouse_models(raw: RawTables, as_of: dt.date | str | None = None) -> dict[str, DataFrame]:
    """Every model the data tests look at, by model name."""
    revenue = marts.revenue_fct(raw.accounts, raw.subscriptions, as_of)
    usage_fct = marts.feature_usage_fct(raw.subscriptions, raw.feature_usage)
    support = marts.support_tickets_fct(raw.accounts, raw.support_tickets)
    churn = marts.churn_events_fct(raw.accounts, raw.churn_events)
    return {
        "accounts": staging.stg_accounts(raw.accounts),
        "subscriptions": staging.stg_subscriptions(raw.subscriptions),
        "stg_feature_usage": staging.stg_feature_usage(raw.feature_usage),
        "support_tickets": staging.stg_support_tickets(raw.support_tickets),
        "churn_events": staging.stg_churn_events(raw.churn_events),
        "feature_dim": staging.feature_dim(raw.feature_usage),
        "account_subscriptions": marts.account_subscriptions(raw.accounts, raw.subscriptions),
        "subscription_feature_usage": marts.subscription_feature_usage(raw.subscriptions,
                                                                       raw.feature_usage),
        "account_support": marts.account_support(raw.accounts, raw.support_tickets),
        "account_churn": marts.account_churn(raw.accounts, raw.churn_events),
        "account_dim": marts.account_dim(raw.accounts),
        "subscription_dim": marts.subscription_dim(raw.subscriptions),
        "revenue_fct": revenue,
        "feature_usage_fct": usage_fct,
        "support_tickets_fct": support,
        "churn_events_fct": churn,
        "account_activity_fct": marts.account_activity_fct(
            raw.accounts, raw.subscriptions, raw.feature_usage, raw.support_tickets,
            raw.churn_events),
    }


# The declared tests: (model, column) pairs tested unique and not-null, those
# tested not-null only, and (child model, column, parent model, field) links.
UNIQUE_KEYS = [
    ("accounts", "account_id"),
    ("subscriptions", "subscription_id"),
    ("stg_feature_usage", "feature_usage_pk"),
    ("support_tickets", "ticket_id"),
    ("churn_events", "churn_event_id"),
    ("feature_dim", "feature_pk"),
    ("account_subscriptions", "account_subscription_pk"),
    ("subscription_feature_usage", "subscription_feature_usage_pk"),
    ("account_support", "account_id"),
    ("account_churn", "account_id"),
    ("account_dim", "account_id"),
    ("subscription_dim", "subscription_id"),
    ("revenue_fct", "subscription_id"),
    ("feature_usage_fct", "subscription_feature_usage_pk"),
    ("support_tickets_fct", "account_id"),
    ("churn_events_fct", "account_id"),
    ("account_activity_fct", "account_date_pk"),
]
NOT_NULL_ONLY = [
    ("subscriptions", "account_id"),
    ("support_tickets", "account_id"),
    ("churn_events", "account_id"),
    ("account_subscriptions", "account_id"),
    ("account_subscriptions", "subscription_id"),
    ("account_activity_fct", "account_id"),
    ("stg_feature_usage", "usage_id"),
    ("stg_feature_usage", "subscription_id"),
    ("subscription_feature_usage", "subscription_id"),
    ("subscription_feature_usage", "feature_fk"),
]
RELATIONSHIPS = [
    ("subscriptions", "account_id", "accounts", "account_id"),
    ("support_tickets", "account_id", "accounts", "account_id"),
    ("churn_events", "account_id", "accounts", "account_id"),
    ("stg_feature_usage", "subscription_id", "subscriptions", "subscription_id"),
    ("subscription_feature_usage", "subscription_id", "subscriptions", "subscription_id"),
    ("subscription_feature_usage", "feature_fk", "feature_dim", "feature_pk"),
    ("account_activity_fct", "account_id", "account_dim", "account_id"),
]


# Hashed keys, which the tests compare as bytes.
HASHED_KEYS = {"feature_usage_pk", "feature_pk", "feature_fk", "account_subscription_pk",
               "subscription_feature_usage_pk", "account_date_pk"}
# Models that are columns of one raw table, which is read again at no greater cost than a copy.
AS_DELIVERED = {"accounts", "subscriptions", "stg_feature_usage", "support_tickets", "churn_events",
                "account_dim", "subscription_dim"}
# Marts that equal another model in all tested columns.
EQUAL_MODELS = {"revenue_fct": "account_subscriptions", "feature_usage_fct": "subscription_feature_usage",
                "support_tickets_fct": "account_support", "churn_events_fct": "account_churn"}


def with_key_bytes(model: DataFrame) -> DataFrame:
    """``model`` with its hashed keys as bytes."""
    return model.withColumns({c: key_bytes(c) for c in model.columns if c in HASHED_KEYS})


def store_tested(spark: SparkSession, models: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """The tested columns of ``models``, stored under ``folder`` once where they take a join or an aggregate."""
    tested = tested_columns(models)
    stored = store_tables(spark, {name: model for name, model in tested.items()
                                  if name not in AS_DELIVERED and name not in EQUAL_MODELS}, folder)
    return tested | stored | {name: stored[same] for name, same in EQUAL_MODELS.items()}


def tested_columns(models: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The models with only those columns that some data test looks at."""
    links = [pair for child, col, parent, field in RELATIONSHIPS
             for pair in ((child, col), (parent, field))]
    tested = {*UNIQUE_KEYS, *NOT_NULL_ONLY, *links}
    return {name: model.select(*[c for c in model.columns if (name, c) in tested])
            for name, model in models.items()}


def data_quality_suite(models: dict[str, DataFrame],
                       warn_only: Collection[tuple[str, str, str]] = ()) -> DataFrame:
    """One row per declared data test with its failure count and status.

    Tests named in ``warn_only`` as (model, column, check) report ``warn``
    instead of ``fail``. A model is read by several tests, so pass stored ones.

    unique: distinct non-NULL values occurring twice or more; not_null: NULL
    rows; relationships: non-NULL child rows without a parent. Not-null
    counts of one model come from a single aggregate over it.
    """
    models = {name: with_key_bytes(model) for name, model in models.items()}
    parts: list[DataFrame] = []
    null_cols: dict[str, list[str]] = {}
    for model, col in UNIQUE_KEYS:
        parts.append(rule_count(model, col, "unique", unique_violations(models[model], col)))
        null_cols.setdefault(model, []).append(col)
    for model, col in NOT_NULL_ONLY:
        null_cols.setdefault(model, []).append(col)
    for model, cols in null_cols.items():
        counts = models[model].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        rows = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                            F.col(c).alias("failures")) for c in cols]))
        parts.append(counts.select(rows.alias("r")).select(
            F.lit(model).alias("model"), "r.column_name", F.lit("not_null").alias("check_name"),
            "r.failures"))
    for child, col, parent, field in RELATIONSHIPS:
        parts.append(rule_count(child, col, "relationships", relationship_violations(
            models[child].select(col), col, models[parent], field)))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    warned = F.concat_ws(".", "model", "column_name", "check_name").isin(
        [".".join(test) for test in warn_only])
    return report.select("model", "column_name", "check_name",
                         F.col("failures").cast("long").alias("failures"),
                         status_of(F.col("failures"), warned).alias("status"))


# --- raw-table profiling ----------------------------------------------------

def usage_id_duplicates(feature_usage: DataFrame) -> DataFrame:
    """usage_id values on two or more rows, most frequent first.

    ``n_subscriptions`` = 1 marks a repeated delivery, more than 1 an id
    shared across subscriptions.
    """
    counted = (feature_usage.where(F.col("usage_id").isNotNull()).groupBy("usage_id")
               .agg(F.count(F.lit(1)).alias("n"),
                    F.count_distinct("subscription_id").alias("n_subscriptions")))
    return counted.where(F.col("n") > 1).orderBy(F.desc("n"), "usage_id")


def null_profile(raw: RawTables) -> DataFrame:
    """NULL count and share of every column of the five raw tables."""
    parts = [null_counts(df, name) for name, df in raw.as_dict().items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Foreign keys of the raw tables: (child table, column, parent table, field).
RAW_LINKS = [
    ("subscriptions", "account_id", "accounts", "account_id"),
    ("feature_usage", "subscription_id", "subscriptions", "subscription_id"),
    ("support_tickets", "account_id", "accounts", "account_id"),
    ("churn_events", "account_id", "accounts", "account_id"),
]


def orphan_references(raw: RawTables) -> DataFrame:
    """Child key values matching no parent row, with the rows carrying each.

    Children are counted per key first, so the anti join sees one row per
    distinct value however many rows carry it.
    """
    tables = raw.as_dict()
    parts = []
    for child, col, parent, field in RAW_LINKS:
        counted = (tables[child].where(F.col(col).isNotNull()).groupBy(col)
                   .agg(F.count(F.lit(1)).alias("n_rows")))
        orphans = relationship_violations(counted, col, tables[parent], field)
        parts.append(orphans.select(F.lit(child).alias("child_table"),
                                    F.lit(col).alias("fk_column"),
                                    F.col(col).alias("fk_value"), "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def temporal_order_violations(raw: RawTables) -> DataFrame:
    """Rows breaking signup <= subscription start <= end and signup <= churn.

    Only rows where both dates exist (and the account, where needed) are
    checked; equal dates are in order.
    """
    signup = raw.accounts.select("account_id", "signup_date")

    def rule(name: str, df: DataFrame, early: str, late: str) -> DataFrame:
        both = F.col(early).isNotNull() & F.col(late).isNotNull()
        return df.agg(F.count_if(both).alias("checked"),
                      F.count_if(both & (F.col(late) < F.col(early))).alias("violations")
                      ).select(F.lit(name).alias("rule"), "checked", "violations")

    subs = raw.subscriptions.select("account_id", "start_date", "end_date")
    return (rule("start_before_signup", subs.join(signup, "account_id"), "signup_date",
                 "start_date")
            .unionByName(rule("end_before_start", subs, "start_date", "end_date"))
            .unionByName(rule("churn_before_signup",
                              raw.churn_events.select("account_id", "churn_date")
                              .join(signup, "account_id"), "signup_date", "churn_date")))


# Documented categorical domains, compared exactly: (table, column, values).
TEXT_DOMAINS = [
    ("accounts", "referral_source", ["organic", "ads", "event", "partner", "other"]),
    ("accounts", "plan_tier", ["Basic", "Pro", "Enterprise"]),
    ("subscriptions", "plan_tier", ["Basic", "Pro", "Enterprise"]),
    ("subscriptions", "billing_frequency", ["monthly", "annual"]),
    ("support_tickets", "priority", ["low", "medium", "high", "urgent"]),
    ("churn_events", "reason_code",
     ["budget", "competitor", "features", "pricing", "support", "unknown"]),
]
# Satisfaction scores must lie in this inclusive range.
SATISFACTION_RANGE = (1.0, 5.0)


def _plain_decimal(c) -> F.Column:
    """A double as plain decimal text (``0.0``, ``5.5``), never exponent form."""
    text = F.regexp_replace(c.cast("decimal(38,9)").cast("string"), "0+$", "")
    return F.when(text.endswith("."), F.concat(text, F.lit("0"))).otherwise(text)


def domain_violations(raw: RawTables) -> DataFrame:
    """Values outside the documented domains, per table, column and value."""
    tables = raw.as_dict()
    parts = []
    for table, col, values in TEXT_DOMAINS:
        bad = tables[table].where(F.col(col).isNotNull() & ~F.col(col).isin(values))
        parts.append(bad.groupBy(F.col(col).alias("bad_value"))
                     .agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                             "bad_value", "n_rows"))
    lo, hi = SATISFACTION_RANGE
    score = F.col("satisfaction_score")
    bad = tables["support_tickets"].where(score.isNotNull() & ~score.between(lo, hi))
    parts.append(bad.groupBy(score).agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit("support_tickets").alias("table_name"),
        F.lit("satisfaction_score").alias("column_name"),
        _plain_decimal(score).alias("bad_value"), "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- cleaning and validation ------------------------------------------------

def usage_dedupe(feature_usage: DataFrame) -> DataFrame:
    """One row per (usage_id, subscription_id): the latest loaded delivery.

    Idempotent, and independent of read order: ties on ``ingested_at`` are
    broken by the other columns.
    """
    return latest_per_key(feature_usage, ["usage_id", "subscription_id"], ["ingested_at"])


@dataclass(frozen=True)
class ValidationRule:
    table: str
    key: str
    parent: str | None
    parent_key_col: str | None
    parent_field: str | None
    unique_key: bool
    date_order: tuple[str, str] | None


VALIDATION_RULES = [
    ValidationRule("accounts", "account_id", None, None, None, True, None),
    ValidationRule("subscriptions", "subscription_id", "accounts", "account_id", "account_id",
                   True, ("start_date", "end_date")),
    ValidationRule("feature_usage", "usage_id", "subscriptions", "subscription_id",
                   "subscription_id", False, None),
    ValidationRule("support_tickets", "ticket_id", "accounts", "account_id", "account_id",
                   True, None),
    ValidationRule("churn_events", "churn_event_id", "accounts", "account_id", "account_id",
                   True, None),
]

OUTCOMES = ["valid", "bad_key", "orphan", "bad_dates"]


def classify_rows(raw: RawTables, rule: ValidationRule) -> DataFrame:
    """The table's rows with an ``outcome``: valid or the first failed rule.

    Repeated keys are found by a grouped count joined back on the key, and
    parents by a left join to the parent's distinct keys; NULL keys never
    enter either join, so no single task receives all of them.
    """
    tables = raw.as_dict()
    df = tables[rule.table]
    key = F.col(rule.key)
    bad_key = key.isNull()
    if rule.unique_key:
        repeated = (df.where(key.isNotNull()).groupBy(rule.key).agg(F.count(F.lit(1)).alias("_n"))
                    .where(F.col("_n") > 1).select(F.col(rule.key).alias("_dup_key"),
                                                   F.lit(True).alias("_dup")))
        df = df.join(repeated, df[rule.key] == repeated["_dup_key"], "left").drop("_dup_key")
        bad_key = bad_key | F.coalesce(F.col("_dup"), F.lit(False))
    outcome = F.when(bad_key, F.lit("bad_key"))
    if rule.parent:
        parents = (tables[rule.parent].select(F.col(rule.parent_field).alias("_parent_key"))
                   .where(F.col("_parent_key").isNotNull()).distinct()
                   .withColumn("_has_parent", F.lit(True)))
        df = df.join(parents, df[rule.parent_key_col] == parents["_parent_key"], "left")
        outcome = outcome.when(~F.coalesce(F.col("_has_parent"), F.lit(False)), F.lit("orphan"))
    if rule.date_order:
        start, end = rule.date_order
        outcome = outcome.when(F.col(end) < F.col(start), F.lit("bad_dates"))
    columns = tables[rule.table].columns
    return df.select(*columns, outcome.otherwise(F.lit("valid")).alias("outcome"))


def validation_report(classified: dict[str, DataFrame]) -> DataFrame:
    """Rows read and rows per outcome, one row per table."""
    parts = []
    for table, df in classified.items():
        parts.append(df.agg(
            F.count(F.lit(1)).alias("rows_read"),
            *[F.count_if(F.col("outcome") == o).alias(f"rows_{o}") for o in OUTCOMES],
        ).select(F.lit(table).alias("table_name"), "rows_read",
                 *[f"rows_{o}" for o in OUTCOMES]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
