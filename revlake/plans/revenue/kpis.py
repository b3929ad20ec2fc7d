"""Recurring-revenue KPIs: MRR, ARR, ARPU, LTV, MRR movements and cohorts.

"Counted" subscriptions are those still open (``end_date`` NULL) and not
flagged churned (``churn_flag`` exactly false). Month-level metrics use the
month-end state of ``revlake.operators.monthly``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlake.functions import month_diff, safe_ratio
from revlake.operators import monthly
from revlake.operators.sequence import carry_forward
from revlake.plans.warehouse.marts import as_of_literal


def counted(subscriptions: DataFrame) -> DataFrame:
    """Open, unchurned subscriptions (a NULL churn flag does not count)."""
    return subscriptions.where(F.col("end_date").isNull() & (F.col("churn_flag") == F.lit(False)))


def kpi_mrr(subscriptions: DataFrame) -> DataFrame:
    """Current MRR, subscriptions and accounts per subscription plan tier."""
    return counted(subscriptions).groupBy("plan_tier").agg(
        F.coalesce(F.sum("mrr_amount"), F.lit(0).cast("long")).alias("mrr"),
        F.count(F.lit(1)).alias("subscriptions"),
        F.count_distinct("account_id").alias("accounts"))


def kpi_arr(subscriptions: DataFrame) -> DataFrame:
    """Current ARR beside twelve times MRR, and rows where ARR is not 12 x MRR."""
    return counted(subscriptions).agg(
        F.coalesce(F.sum("arr_amount"), F.lit(0).cast("long")).alias("arr"),
        (F.coalesce(F.sum("mrr_amount"), F.lit(0).cast("long")) * 12).alias("mrr_times_12"),
        F.count_if(F.col("arr_amount") != F.col("mrr_amount") * 12).alias("mismatched"))


def kpi_arpu(accounts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """MRR per paying account by account industry and subscription plan tier."""
    subs = counted(subscriptions).select("account_id", "plan_tier", "mrr_amount")
    joined = subs.join(accounts.select("account_id", "industry"), "account_id", "inner")
    return joined.groupBy("industry", "plan_tier").agg(
        F.sum("mrr_amount").alias("mrr"),
        F.count_distinct("account_id").alias("accounts")).withColumn(
        "arpu", safe_ratio("mrr", "accounts"))


def kpi_arpu_rollup(accounts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """ARPU per industry and plan tier with industry subtotals and a grand total.

    One ``rollup`` pass; ``grouping_level`` is 0 for (industry, plan tier)
    rows, 1 for an industry's subtotal and 3 for the grand total, which keeps
    subtotal rows apart from groups whose industry or tier is NULL.
    """
    subs = counted(subscriptions).select("account_id", "plan_tier", "mrr_amount")
    joined = subs.join(accounts.select("account_id", "industry"), "account_id", "inner")
    g = joined.rollup("industry", "plan_tier").agg(
        F.grouping_id().cast("int").alias("grouping_level"),
        F.sum("mrr_amount").alias("mrr"),
        F.count_distinct("account_id").alias("accounts"))
    return g.select("industry", "plan_tier", "grouping_level", "mrr", "accounts",
                    safe_ratio("mrr", "accounts").alias("arpu"))


def kpi_ltv(accounts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Revenue lifetime value per account plan tier: ARPU x mean lifetime."""
    subs = subscriptions.drop("plan_tier").join(
        accounts.select("account_id", "plan_tier"), "account_id", "inner")
    is_counted = F.col("end_date").isNull() & (F.col("churn_flag") == F.lit(False))
    ended = F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    seg = subs.groupBy("plan_tier").agg(
        F.sum(F.when(is_counted, F.col("mrr_amount"))).alias("_mrr"),
        F.count_distinct(F.when(is_counted, F.col("account_id"))).alias("_accounts"),
        F.avg(F.when(ended, month_diff("end_date", "start_date"))).alias("mean_lifetime_months"),
        F.count_if(ended).alias("ended_subscriptions"))
    arpu = safe_ratio("_mrr", "_accounts")
    return seg.select("plan_tier", arpu.alias("arpu"), "mean_lifetime_months",
                      "ended_subscriptions",
                      (arpu * F.col("mean_lifetime_months")).alias("ltv"))


# --- MRR movements ----------------------------------------------------------

def mrr_movements(subscriptions: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Opening and closing MRR per account and month, with the movement class.

    One row per account and month from its first start month to the month of
    ``as_of``. ``new`` needs no earlier positive month-end; MRR returning
    from zero after one is ``reactivation``.
    """
    day = as_of_literal(as_of)
    grid = monthly.month_grid(monthly.subscription_starts(subscriptions), day)
    deltas = monthly.month_deltas(subscriptions, day,
                                  F.coalesce(F.col("mrr_amount"), F.lit(0).cast("long")))
    state = monthly.running_state(grid, deltas, "closing_mrr")
    w = Window.partitionBy("account_id").orderBy("month")
    opening = F.coalesce(F.lag("closing_mrr").over(w), F.lit(0).cast("long"))
    ever_positive = F.coalesce(F.max("closing_mrr").over(
        w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0).cast("long")) > 0
    s = state.select("account_id", "month", opening.alias("opening_mrr"), "closing_mrr",
                     ever_positive.alias("_seen"))
    o, c = F.col("opening_mrr"), F.col("closing_mrr")
    movement = (F.when(o == c, "unchanged").when(c == 0, "churned")
                .when((o == 0) & ~F.col("_seen"), "new").when(o == 0, "reactivation")
                .when(c > o, "expansion").otherwise("contraction"))
    return s.select("account_id", "month", "opening_mrr", "closing_mrr",
                    (c - o).alias("mrr_change"), movement.alias("movement"))


def mrr_bridge(movements: DataFrame) -> DataFrame:
    """Monthly MRR waterfall built from ``mrr_movements`` rows."""
    mv, ch = F.col("movement"), F.col("mrr_change")
    o, c = F.col("opening_mrr"), F.col("closing_mrr")

    def total(expr):
        return F.coalesce(F.sum(expr), F.lit(0).cast("long"))

    return movements.groupBy("month").agg(
        total(o).alias("opening_mrr"),
        total(F.when(mv == "new", ch)).alias("new_mrr"),
        total(F.when(mv == "reactivation", ch)).alias("reactivation_mrr"),
        total(F.when(mv == "expansion", ch)).alias("expansion_mrr"),
        total(F.when(mv == "contraction", o - c)).alias("contraction_mrr"),
        total(F.when(mv == "churned", o)).alias("churned_mrr"),
        total(c).alias("closing_mrr"),
        F.count_if(c > 0).alias("accounts"))


def mrr_change_drivers(subscriptions: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Expansion and contraction per month, split into more or fewer seats and dearer or cheaper ones.

    The seat part of an account's change is its change in seats at the old price per seat (0
    without seats before); the plan part is the rest. Only subscriptions that pay count.
    """
    day = as_of_literal(as_of)
    paid = F.when(F.col("mrr_amount") > 0, F.col("seats"))
    seats = monthly.running_state(
        monthly.month_grid(monthly.subscription_starts(subscriptions), day),
        monthly.month_deltas(subscriptions, day, F.coalesce(paid, F.lit(0)).cast("long")), "seats")
    before = F.lag("seats").over(Window.partitionBy("account_id").orderBy("month"))
    seats = seats.select(F.col("account_id").alias("_account"), F.col("month").alias("_month"), "seats",
                         before.alias("_before"))
    changed = mrr_movements(subscriptions, as_of).where(F.col("movement").isin("expansion", "contraction")).join(
        seats, F.col("account_id").eqNullSafe(F.col("_account")) & (F.col("month") == F.col("_month")))
    seat_part = F.coalesce(safe_ratio((F.col("seats") - F.col("_before")) * F.col("opening_mrr"), "_before"), F.lit(0.0))
    sums = changed.groupBy("month", "movement").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("mrr_change").alias("mrr_change"),
        F.sum(seat_part).alias("seat_mrr"))
    return sums.withColumn("plan_mrr", F.col("mrr_change") - F.col("seat_mrr"))


def kpi_nrr(movements: DataFrame, accounts: DataFrame) -> DataFrame:
    """Net revenue retention of existing accounts per month, tier and industry."""
    existing = movements.where(F.col("opening_mrr") > 0).join(
        accounts.select("account_id", "plan_tier", "industry"), "account_id", "left")
    mv, ch = F.col("movement"), F.col("mrr_change")
    o, c = F.col("opening_mrr"), F.col("closing_mrr")

    def total(expr):
        return F.coalesce(F.sum(expr), F.lit(0).cast("long"))

    g = existing.groupBy("month", "plan_tier", "industry").agg(
        total(o).alias("opening_mrr"),
        total(F.when(mv == "expansion", ch)).alias("expansion_mrr"),
        total(F.when(mv == "contraction", o - c)).alias("contraction_mrr"),
        total(F.when(mv == "churned", o)).alias("churned_mrr"))
    retained = (F.col("opening_mrr") + F.col("expansion_mrr") - F.col("contraction_mrr")
                - F.col("churned_mrr"))
    return g.withColumn("nrr", safe_ratio(retained, "opening_mrr"))


def revenue_cohorts(movements: DataFrame, accounts: DataFrame) -> DataFrame:
    """MRR and paying accounts per signup cohort, channel and age in months."""
    acc = (accounts.where(F.col("signup_date").isNotNull())
           .select("account_id", F.trunc("signup_date", "month").alias("cohort_month"),
                   "referral_source"))
    sizes = acc.groupBy("cohort_month", "referral_source").agg(
        F.count(F.lit(1)).alias("cohort_accounts")).select(
        F.col("cohort_month").alias("_cm"), F.col("referral_source").alias("_rs"),
        "cohort_accounts")
    rows = movements.join(acc, "account_id", "inner")
    g = rows.groupBy("cohort_month", "referral_source",
                     month_diff("month", "cohort_month").cast("int").alias("age_months")).agg(
        F.sum("closing_mrr").alias("mrr"),
        F.count_if(F.col("closing_mrr") > 0).alias("paying_accounts"))
    same = (F.col("cohort_month").eqNullSafe(F.col("_cm"))
            & F.col("referral_source").eqNullSafe(F.col("_rs")))
    return g.join(sizes, same, "left").select(
        "cohort_month", "referral_source", "age_months", "mrr", "paying_accounts",
        "cohort_accounts")


def _month_span(subscriptions: DataFrame, as_of) -> DataFrame:
    """Every month from the earliest start month to the month of ``as_of``.

    Bounded by the calendar span, not by the data volume.
    """
    first = subscriptions.agg(F.trunc(F.min("start_date"), "month").alias("m0"))
    last = F.trunc(as_of, "month")
    return first.where(F.col("m0") <= last).select(F.explode(F.sequence(
        F.col("m0"), last, F.expr("INTERVAL 1 MONTH"))).alias("month"))


def kpi_revenue_churn(subscriptions: DataFrame,
                      as_of: dt.date | str | None = None) -> DataFrame:
    """Monthly MRR lost to ended subscriptions and downgrades over opening MRR.

    Opening MRR of month ``m`` counts subscriptions whose active range covers
    ``m - 1``; churned MRR those whose range ends at ``m - 1``. Both come from
    per-month sums of signed deltas; the running total then runs over one
    row per month.
    """
    day = as_of_literal(as_of)
    value = F.coalesce(F.col("mrr_amount"), F.lit(0).cast("long"))
    ranged = monthly.active_month_range(subscriptions, day).withColumn("_v", value)
    deltas = monthly.month_deltas(subscriptions, day, value).groupBy("month").agg(
        F.sum("delta").alias("delta"))
    churned = ranged.groupBy(F.add_months(F.col("last_month"), 1).alias("month")).agg(
        F.sum("_v").alias("churned_mrr"))
    # The previous subscription of the same account in (start_date,
    # subscription_id) order, carried per month bucket so that an account
    # with very many subscriptions is spread over many tasks.
    ordered = (subscriptions.where(F.col("start_date").isNotNull())
               .withColumn("_self", F.struct(value.alias("v"))))
    with_prev = carry_forward(ordered, ["account_id"], ["start_date", "subscription_id"], "_self",
                              F.trunc("start_date", "month"), "_prev")
    prev = F.coalesce(F.col("_prev.v"), F.lit(0).cast("long"))
    downs = (with_prev.select("start_date", "downgrade_flag", value.alias("_v"), prev.alias("_p"))
             .where((F.col("downgrade_flag") == F.lit(True)) & (F.col("start_date") <= day))
             .groupBy(F.trunc("start_date", "month").alias("month"))
             .agg(F.sum(F.greatest(F.col("_p") - F.col("_v"), F.lit(0).cast("long")))
                  .alias("downgrade_mrr")))
    months = (_month_span(subscriptions, day).join(deltas, "month", "left")
              .join(churned, "month", "left").join(downs, "month", "left"))
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("long")
    out = months.select(
        "month",
        F.coalesce(F.sum("delta").over(running), zero).alias("opening_mrr"),
        F.coalesce("churned_mrr", zero).alias("churned_mrr"),
        F.coalesce("downgrade_mrr", zero).alias("downgrade_mrr"))
    return out.withColumn("revenue_churn", safe_ratio(
        F.col("churned_mrr") + F.col("downgrade_mrr"), "opening_mrr"))
