"""Product-engagement KPIs over feature usage.

Usage reaches an account only through its subscription. Every job reduces
usage by (subscription, ...) before joining subscriptions: map tasks combine
partial aggregates, so a subscription carrying a large share of all usage
rows becomes a handful of rows per task before any shuffle or join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlake.functions import count_when, safe_ratio
from revlake.operators.sequence import magnitude, running_sums
from revlake.plans.revenue.kpis import counted
from revlake.plans.warehouse.marts import as_of_literal


def _sub_accounts(subscriptions: DataFrame) -> DataFrame:
    return subscriptions.select("subscription_id", "account_id")


def kpi_active_days(subscriptions: DataFrame, feature_usage: DataFrame) -> DataFrame:
    """Distinct usage days, subscriptions and rows per account and Monday week."""
    per_day = (feature_usage.where(F.col("usage_date").isNotNull())
               .groupBy("subscription_id", "usage_date").agg(F.count(F.lit(1)).alias("_rows")))
    j = per_day.join(_sub_accounts(subscriptions), "subscription_id", "inner")
    return j.groupBy("account_id", F.trunc("usage_date", "week").alias("week_start")).agg(
        F.count_distinct("usage_date").alias("active_days"),
        F.count_distinct("subscription_id").alias("active_subscriptions"),
        F.sum("_rows").alias("usage_rows"))


def subscription_active_days(feature_usage: DataFrame) -> DataFrame:
    """Distinct usage days and rows per subscription and Monday week."""
    per_day = (feature_usage.where(F.col("usage_date").isNotNull()
                                   & F.col("subscription_id").isNotNull())
               .groupBy("subscription_id", "usage_date").agg(F.count(F.lit(1)).alias("_rows")))
    return per_day.groupBy("subscription_id", F.trunc("usage_date", "week").alias("week_start")).agg(
        F.count(F.lit(1)).alias("active_days"), F.sum("_rows").alias("usage_rows"))


def kpi_feature_adoption(accounts: DataFrame, subscriptions: DataFrame,
                         feature_usage: DataFrame) -> DataFrame:
    """Share of all accounts that have used each feature."""
    pairs = (feature_usage.where(F.col("feature_name").isNotNull())
             .select("subscription_id", "feature_name").distinct())
    j = (pairs.join(_sub_accounts(subscriptions), "subscription_id", "inner")
         .join(accounts.select("account_id"), "account_id", "left_semi"))
    total = accounts.agg(F.count(F.lit(1))).scalar()
    g = j.groupBy("feature_name").agg(F.count_distinct("account_id").alias("adopting_accounts"))
    return g.select("feature_name", "adopting_accounts", total.alias("total_accounts"),
                    safe_ratio("adopting_accounts", total).alias("adoption_rate"))


def beta_adoption(subscriptions: DataFrame, feature_usage: DataFrame) -> DataFrame:
    """Accounts using each feature per month, and those using it while flagged beta."""
    month = F.trunc("usage_date", "month")
    per_sub = (feature_usage.where(F.col("feature_name").isNotNull()
                                   & F.col("usage_date").isNotNull())
               .groupBy("subscription_id", "feature_name", month.alias("month"))
               .agg(count_when(F.col("is_beta_feature")).alias("_beta_rows")))
    j = per_sub.join(_sub_accounts(subscriptions), "subscription_id", "inner")
    per_account = j.groupBy("feature_name", "month", "account_id").agg(
        F.sum("_beta_rows").alias("_beta_rows"))
    g = per_account.groupBy("feature_name", "month").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("_beta_rows") > 0).alias("beta_users"),
        F.sum("_beta_rows").alias("beta_rows"))
    return g.select("feature_name", "month", "users", "beta_users",
                    safe_ratio("beta_users", "users").alias("beta_share"), "beta_rows")


def kpi_error_rate(feature_usage: DataFrame) -> DataFrame:
    """Errors over uses per feature, as a ratio of sums."""
    g = feature_usage.groupBy("feature_name").agg(F.sum("error_count").alias("errors"),
                                                  F.sum("usage_count").alias("uses"))
    return g.withColumn("error_rate", safe_ratio("errors", "uses"))


# Lower edges of the early-usage buckets: uses in the first 30 days.
DEFAULT_EDGES = (1, 10, 50, 200)
# The same for seconds of use: any, an hour, ten hours, fifty hours.
DURATION_EDGES = (1, 3600, 36_000, 180_000)


def bucket_labels(edges: Sequence[int]) -> list[tuple[int | None, int | None, str]]:
    """(low, high, label) per bucket; low inclusive, high exclusive, None open."""
    edges = list(edges)
    out: list[tuple[int | None, int | None, str]] = [
        (None, edges[0], "0" if edges[0] == 1 else f"0-{edges[0] - 1}")]
    for lo, hi in zip(edges, edges[1:]):
        out.append((lo, hi, f"{lo}-{hi - 1}"))
    out.append((edges[-1], None, f"{edges[-1]}+"))
    return out


def early_usage(accounts: DataFrame, subscriptions: DataFrame, feature_usage: DataFrame,
                churn_events: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Each account's usage in its first 30 days, as sums of ``measures``, and whether it churned."""
    per_day = (feature_usage.where(F.col("usage_date").isNotNull())
               .groupBy("subscription_id", "usage_date")
               .agg(*[F.sum(F.coalesce(F.col(m), F.lit(0).cast("long"))).alias(m) for m in measures]))
    acc = accounts.where(F.col("signup_date").isNotNull()).select("account_id", "signup_date")
    early = (per_day.join(_sub_accounts(subscriptions), "subscription_id", "inner")
             .join(acc, "account_id", "inner")
             .where((F.col("usage_date") >= F.col("signup_date"))
                    & (F.col("usage_date") <= F.date_add("signup_date", 29)))
             .groupBy("account_id").agg(*[F.sum(m).alias(m) for m in measures]))
    churned = (churn_events.where(F.col("is_reactivation") == F.lit(False))
               .select("account_id").distinct().withColumn("_churned", F.lit(True)))
    return acc.join(early, "account_id", "left").join(churned, "account_id", "left").select(
        "account_id", *[F.coalesce(F.col(m), F.lit(0).cast("long")).alias(m) for m in measures],
        F.coalesce(F.col("_churned"), F.lit(False)).alias("churned"))


def activation_threshold(accounts: DataFrame, subscriptions: DataFrame,
                         feature_usage: DataFrame, churn_events: DataFrame,
                         edges: Sequence[int] = DEFAULT_EDGES,
                         measure: str = "usage_count") -> DataFrame:
    """Churn rate by usage volume in an account's first 30 days.

    ``measure`` is the usage column summed up: ``usage_count`` or
    ``usage_duration_secs``; ``edges`` are in its unit.
    """
    uses, label = F.col(measure), None
    for lo, hi, name in bucket_labels(edges):
        cond = uses < hi if lo is None else (uses >= lo if hi is None else
                                              (uses >= lo) & (uses < hi))
        label = F.when(cond, name) if label is None else label.when(cond, name)
    g = early_usage(accounts, subscriptions, feature_usage, churn_events, [measure]).groupBy(
        label.alias("usage_bucket")).agg(
        F.count(F.lit(1)).alias("accounts"), F.count_if("churned").alias("churned_accounts"))
    return g.withColumn("churn_rate", safe_ratio("churned_accounts", "accounts"))


ACTIVATION_MEASURES = ["usage_count", "usage_duration_secs"]


def activation_search(accounts: DataFrame, subscriptions: DataFrame, feature_usage: DataFrame,
                      churn_events: DataFrame) -> DataFrame:
    """The early usage that best tells accounts that stay from those that churn (see ``best_splits``)."""
    early = early_usage(accounts, subscriptions, feature_usage, churn_events, ACTIVATION_MEASURES)
    return best_splits(early, ACTIVATION_MEASURES)


def best_splits(early: DataFrame, measures: Sequence[str]) -> DataFrame:
    """For each of ``measures``, the threshold that separates churned accounts best.

    Every value that occurs is tried as threshold. Among those below which the
    churn rate is higher, the one that explains most of the variance of churn
    wins, then the lower one; without any, the row is NULL. Accounts are
    first counted per value, and running totals over the values give both
    sides of every split.
    """
    value = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("threshold"))
                                for m in measures]))
    counts = (early.select(value.alias("v"), "churned").groupBy("v.measure", "v.threshold")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if("churned").alias("lost")))
    splits = running_sums(counts, ["measure"], ["threshold"], ["n", "lost"], magnitude(F.col("threshold")))
    total = counts.groupBy("measure").agg(F.sum("n").alias("all"), F.sum("lost").alias("all_lost"))
    below, lost = F.col("n_before"), F.col("lost_before")
    # n_below * n_above * (difference of rates) ** 2, over whole numbers as far as possible.
    apart = lost * F.col("all") - F.col("all_lost") * below
    explained = apart.cast("double") * apart / (below * (F.col("all") - below))
    best = splits.join(total, "measure").groupBy("measure").agg(F.max(F.when((below > 0) & (apart > 0), F.struct(
        explained.alias("explained"), (-F.col("threshold")).alias("lowest"), below.alias("below"), lost.alias("lost"),
        (F.col("all") - below).alias("above"), (F.col("all_lost") - lost).alias("lost_above")))).alias("best"))
    names = early.sparkSession.createDataFrame([(m,) for m in measures], "measure string")
    return names.join(best, "measure", "left").select(
        "measure", (-F.col("best.lowest")).alias("threshold"), F.col("best.below").alias("accounts_below"),
        (F.col("best.lost") / F.col("best.below")).alias("churn_rate_below"),
        F.col("best.above").alias("accounts_reaching"),
        (F.col("best.lost_above") / F.col("best.above")).alias("churn_rate_reaching"))


def _pearson(x: F.Column, y: F.Column) -> F.Column:
    """Population correlation; NULL for fewer than two points or zero variance."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def beta_usage_correlation(subscriptions: DataFrame, feature_usage: DataFrame,
                           support_tickets: DataFrame) -> DataFrame:
    """Correlation over accounts of beta-usage share with CSAT and with upgrade rate.

    The three per-account measures are joined once; each correlation then
    uses only the accounts where both of its measures are defined.
    """
    per_sub = feature_usage.groupBy("subscription_id").agg(
        count_when(F.col("is_beta_feature")).alias("_beta"),
        F.count("is_beta_feature").alias("_flagged"))
    beta = (per_sub.join(_sub_accounts(subscriptions), "subscription_id", "inner")
            .groupBy("account_id").agg(F.sum("_beta").alias("_beta"),
                                       F.sum("_flagged").alias("_flagged"))
            .select("account_id", safe_ratio("_beta", "_flagged").alias("beta_share"))
            .where(F.col("beta_share").isNotNull()))
    csat = support_tickets.groupBy("account_id").agg(F.avg("satisfaction_score").alias("csat"))
    upgrade = subscriptions.groupBy("account_id").agg(
        safe_ratio(count_when(F.col("upgrade_flag")), F.count(F.lit(1))).alias("upgrade_rate"))
    j = beta.join(csat, "account_id", "left").join(upgrade, "account_id", "left")
    b, c, u = F.col("beta_share"), F.col("csat"), F.col("upgrade_rate")
    with_c, with_u = c.isNotNull(), u.isNotNull()
    return j.agg(
        F.count_if(with_c).alias("n_csat"),
        _pearson(F.when(with_c, b), c).alias("corr_beta_csat"),
        F.count_if(with_u).alias("n_upgrade"),
        _pearson(F.when(with_u, b), u).alias("corr_beta_upgrade"))


def usage_daily(subscriptions: DataFrame, feature_usage: DataFrame) -> DataFrame:
    """Daily uses, seconds, errors and distinct accounts per feature."""
    per_sub = feature_usage.groupBy("usage_date", "feature_name", "subscription_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("usage_count").alias("_uses"),
        F.sum("usage_duration_secs").alias("_secs"), F.sum("error_count").alias("_errs"))
    j = per_sub.join(_sub_accounts(subscriptions), "subscription_id", "left")
    return j.groupBy("usage_date", "feature_name").agg(
        F.sum("_rows").alias("usage_rows"), F.sum("_uses").alias("uses"),
        F.sum("_secs").alias("duration_secs"), F.sum("_errs").alias("errors"),
        F.count_distinct("account_id").alias("accounts"))


def feature_usage_by_tier(subscriptions: DataFrame, feature_usage: DataFrame) -> DataFrame:
    """Uses of each feature per subscription plan tier and its share of the tier."""
    per_sub = feature_usage.groupBy("subscription_id", "feature_name").agg(
        F.sum("usage_count").alias("_uses"))
    j = per_sub.join(subscriptions.select("subscription_id", "plan_tier"), "subscription_id",
                     "inner")
    g = j.groupBy("plan_tier", "feature_name").agg(
        F.coalesce(F.sum("_uses"), F.lit(0).cast("long")).alias("uses"),
        F.count(F.lit(1)).alias("subscriptions"))
    tier_total = F.sum("uses").over(Window.partitionBy("plan_tier"))
    return g.select("plan_tier", "feature_name", "uses",
                    safe_ratio(F.col("uses"), tier_total).alias("tier_share"), "subscriptions")


# Trailing window of the spike test, in days, and the number of standard
# deviations above the trailing mean that makes a spike.
SPIKE_WINDOW_DAYS = 28
SPIKE_SIGMAS = 3.0


def usage_spikes(feature_usage: DataFrame, window_days: int = SPIKE_WINDOW_DAYS,
                 sigmas: float = SPIKE_SIGMAS) -> DataFrame:
    """Feature-days whose uses exceed the trailing mean by ``sigmas`` deviations.

    Daily totals are reduced per (feature, day) first; the trailing window is
    a range frame over day numbers, so missing days count as zero without a
    dense calendar.
    """
    daily = (feature_usage.where(F.col("feature_name").isNotNull()
                                 & F.col("usage_date").isNotNull())
             .groupBy("feature_name", "usage_date")
             .agg(F.sum(F.coalesce(F.col("usage_count"), F.lit(0).cast("long")))
                  .alias("total_uses")))
    day = F.unix_date("usage_date")
    by_feature = Window.partitionBy("feature_name")
    trailing = by_feature.orderBy(day).rangeBetween(-window_days, -1)
    x = F.col("total_uses").cast("double")
    s1 = F.coalesce(F.sum(x).over(trailing), F.lit(0.0))
    s2 = F.coalesce(F.sum(x * x).over(trailing), F.lit(0.0))
    stats = daily.select(
        "feature_name", "usage_date", "total_uses",
        (s1 / window_days).alias("trailing_mean"),
        (s2 / window_days).alias("_m2"),
        F.min("usage_date").over(by_feature).alias("_first"))
    sd = F.sqrt(F.greatest(F.col("_m2") - F.col("trailing_mean") ** 2, F.lit(0.0)))
    out = stats.withColumn("trailing_sd", sd)
    spike = ((F.col("_first") <= F.date_sub("usage_date", window_days))
             & (F.col("total_uses") > F.col("trailing_mean") + sigmas * F.col("trailing_sd")))
    return out.where(spike).select("feature_name", "usage_date", "total_uses", "trailing_mean",
                                   "trailing_sd")


# Size of the HyperLogLog sketches (2^14 buckets): about 0.8% standard
# error, so every estimate stays well inside a 5% band.
REACH_LG_K = 14


def feature_reach_sketches(subscriptions: DataFrame, feature_usage: DataFrame,
                           lg_k: int = REACH_LG_K) -> DataFrame:
    """Per feature and month: a HyperLogLog sketch of the accounts reached and exact rows.

    Sketches merge map-side and can be stored; a dashboard then answers
    reach over any span of months by merging stored sketches
    (``reach_over``) instead of rescanning the usage history.
    """
    month = F.trunc("usage_date", "month")
    per_sub = (feature_usage.where(F.col("feature_name").isNotNull()
                                   & F.col("usage_date").isNotNull())
               .groupBy("subscription_id", "feature_name", month.alias("month"))
               .agg(F.count(F.lit(1)).alias("_rows")))
    j = per_sub.join(_sub_accounts(subscriptions), "subscription_id", "inner")
    return j.groupBy("feature_name", "month").agg(
        F.hll_sketch_agg("account_id", lg_k).alias("reach_sketch"),
        F.sum("_rows").alias("rows_seen"))


def reach_over(sketches: DataFrame, *group: str) -> DataFrame:
    """Approximate distinct accounts per ``group`` from stored monthly sketches."""
    return sketches.groupBy(*group).agg(
        F.hll_sketch_estimate(F.hll_union_agg("reach_sketch")).cast("double")
        .alias("approx_accounts"),
        F.sum("rows_seen").alias("rows_seen"))


def approx_feature_reach(subscriptions: DataFrame, feature_usage: DataFrame,
                         lg_k: int = REACH_LG_K) -> DataFrame:
    """Approximate distinct accounts per feature and month, with exact row counts."""
    sketches = feature_reach_sketches(subscriptions, feature_usage, lg_k)
    return sketches.select(
        "feature_name", "month",
        F.hll_sketch_estimate("reach_sketch").cast("double").alias("approx_accounts"),
        "rows_seen")


def subscription_engagement(subscriptions: DataFrame, feature_usage: DataFrame,
                            as_of: dt.date | str | None = None) -> DataFrame:
    """Recent active days and idle time of every paying subscription.

    The 28 days that end with ``as_of`` stand beside the 28 before them. A
    subscription never used has been idle since its start.
    """
    day = as_of_literal(as_of)
    paying = counted(subscriptions).where(F.col("mrr_amount") > 0)
    age = F.datediff(day, "usage_date")
    days = (feature_usage.where(F.col("usage_date") <= day)
            .select("subscription_id", "usage_date").distinct())
    used = days.groupBy("subscription_id").agg(
        F.count_if(age < 7).alias("_7d"), F.count_if(age < 28).alias("_28d"),
        F.count_if(age.between(28, 55)).alias("_before"), F.max("usage_date").alias("last_used"))
    zero = F.lit(0).cast("long")
    return paying.join(used, "subscription_id", "left").select(
        "subscription_id", "account_id", "plan_tier", "mrr_amount",
        F.coalesce("_7d", zero).alias("active_days_7d"),
        F.coalesce("_28d", zero).alias("active_days_28d"),
        F.coalesce("_before", zero).alias("previous_active_days_28d"), "last_used",
        F.datediff(day, F.coalesce("last_used", "start_date")).cast("long").alias("idle_days"))


# Days after first using a feature over which an account's MRR is followed.
EXPANSION_DAYS = 90


def expansion_by_feature(subscriptions: DataFrame, feature_usage: DataFrame,
                         as_of: dt.date | str | None = None) -> DataFrame:
    """MRR that accounts gained in the 90 days after first using each feature.

    MRR on a day is the running sum of an account's subscription starts and ends.
    These and the days asked for are stacked into one window per account, so no
    adoption is paired with every subscription. Only accounts whose 90 days
    are over by ``as_of`` enter the sums.
    """
    day = as_of_literal(as_of)
    zero = F.lit(0).cast("long")
    adopted = (feature_usage.where(F.col("feature_name").isNotNull() & F.col("usage_date").isNotNull())
               .groupBy("subscription_id", "feature_name").agg(F.min("usage_date").alias("day"))
               .join(_sub_accounts(subscriptions), "subscription_id")
               .groupBy("account_id", "feature_name").agg(F.min("day").alias("day")))
    asked = adopted.select("account_id", "feature_name", F.explode(F.array(
        F.struct("day", F.lit(False).alias("later")),
        F.struct(F.date_add("day", EXPANSION_DAYS).alias("day"), F.lit(True).alias("later")))).alias("at"))
    mrr = F.coalesce("mrr_amount", zero)
    lasted = F.col("start_date").isNotNull() & (F.col("end_date").isNull() | (F.col("end_date") > F.col("start_date")))
    changes = (subscriptions.where(lasted).select("account_id", F.explode(F.array(
        F.struct(F.col("start_date").alias("day"), mrr.alias("delta")),
        F.struct(F.col("end_date").alias("day"), (-mrr).alias("delta")))).alias("c"))
        .where(F.col("c.day").isNotNull())
        .groupBy("account_id", F.col("c.day").alias("day")).agg(F.sum("c.delta").alias("delta")))
    stacked = asked.select("account_id", "feature_name", "at.day", "at.later", zero.alias("delta")).unionByName(
        changes, allowMissingColumns=True)
    so_far = (Window.partitionBy("account_id").orderBy("day")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    state = stacked.withColumn("mrr", F.sum("delta").over(so_far)).where(F.col("later").isNotNull())
    per_account = state.groupBy("account_id", "feature_name").agg(
        F.max("day").alias("until"), F.max(F.when(~F.col("later"), F.col("mrr"))).alias("before"),
        F.max(F.when(F.col("later"), F.col("mrr"))).alias("after"))
    observed = F.col("until") <= day
    expanded = observed & (F.col("before") > 0) & (F.col("after") > F.col("before"))

    def total(cond: F.Column, value: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(cond, value)), zero)

    return per_account.groupBy("feature_name").agg(
        F.count(F.lit(1)).alias("adopters"), F.count_if(observed).alias("observed_adopters"),
        total(observed, F.col("before")).alias("opening_mrr"),
        F.count_if(expanded).alias("expanded_accounts"),
        total(expanded, F.col("after") - F.col("before")).alias("expansion_mrr")).withColumn(
        "expansion_rate", safe_ratio("expansion_mrr", "opening_mrr"))
