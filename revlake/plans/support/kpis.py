"""Support-load and account-health KPIs over tickets.

Per-account running values are computed over one row per account and
ticket day, after tickets of a day are combined, so an account that files a
large share of all tickets still yields at most one row per calendar day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlake.functions import count_when, month_diff, safe_ratio
from revlake.operators.ranking import exact_quantiles
from revlake.plans.warehouse.marts import as_of_literal


def account_summary(accounts: DataFrame, subscriptions: DataFrame, support_tickets: DataFrame,
                    as_of: dt.date | str | None = None) -> DataFrame:
    """Tickets, lifetime spend and open-subscription status per account."""
    day = as_of_literal(as_of)
    tickets = support_tickets.groupBy("account_id").agg(
        F.count("ticket_id").alias("total_support_tickets"))
    ltv = F.col("mrr_amount") * month_diff(F.coalesce(F.col("end_date"), day), "start_date")
    subs = subscriptions.groupBy("account_id").agg(
        F.sum(ltv).alias("lifetime_spend"), F.count(F.lit(1)).alias("subscriptions"),
        F.count_if(F.col("end_date").isNull()).alias("open_subscriptions"))
    j = (accounts.select("account_id", "account_name", "plan_tier")
         .join(tickets, "account_id", "left").join(subs, "account_id", "left"))
    zero = F.lit(0).cast("long")
    open_subs = F.coalesce(F.col("open_subscriptions"), zero)
    return j.select("account_id", "account_name", "plan_tier",
                    F.coalesce(F.col("total_support_tickets"), zero).alias("total_support_tickets"),
                    "lifetime_spend",
                    F.coalesce(F.col("subscriptions"), zero).alias("subscriptions"),
                    open_subs.alias("open_subscriptions"),
                    F.when(open_subs > 0, "active").otherwise("inactive").alias("status"))


def _tickets_with_account(accounts: DataFrame, support_tickets: DataFrame,
                          *columns: str) -> DataFrame:
    return support_tickets.join(accounts.select("account_id", *columns), "account_id", "inner")


def kpi_support_health(accounts: DataFrame, support_tickets: DataFrame) -> DataFrame:
    """Mean resolution time, first response and CSAT over tickets, per plan tier."""
    t = _tickets_with_account(accounts, support_tickets, "plan_tier")
    return t.groupBy("plan_tier").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.avg("resolution_time_hours").alias("mttr_hours"),
        F.avg("first_response_time_minutes").alias("mean_first_response_minutes"),
        F.avg("satisfaction_score").alias("csat"))


# An account is frustrated once its running mean CSAT falls below this value
# or its running escalations exceed the count below; churn is looked for
# within the given number of days after that point.
FRUSTRATION_CSAT = 3.0
FRUSTRATION_ESCALATIONS = 2
CHURN_WINDOW_DAYS = 60


def ticket_day_running(support_tickets: DataFrame) -> DataFrame:
    """Running CSAT and escalations per account and ticket day.

    Tickets of one day count together; the running values on day ``d`` cover
    every ticket submitted on or before ``d``.
    """
    days = (support_tickets.where(F.col("submitted_at").isNotNull())
            .groupBy("account_id", F.col("submitted_at").alias("day"))
            .agg(F.sum("satisfaction_score").alias("_s"),
                 F.count("satisfaction_score").alias("_n"),
                 count_when(F.col("escalation_flag")).alias("_e")))
    w = (Window.partitionBy("account_id").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return days.select(
        "account_id", "day",
        F.try_divide(F.sum("_s").over(w), F.sum("_n").over(w).cast("double"))
        .alias("running_csat"),
        F.sum("_e").over(w).alias("running_escalations"))


def is_frustrated(csat: F.Column, escalations: F.Column) -> F.Column:
    """Running CSAT below the threshold, or running escalations above it."""
    return (csat < FRUSTRATION_CSAT) | (escalations > FRUSTRATION_ESCALATIONS)


def support_tipping_point(support_tickets: DataFrame, churn_events: DataFrame,
                          window_days: int = CHURN_WINDOW_DAYS) -> DataFrame:
    """Churn within ``window_days`` for frustrated accounts against the others."""
    running = ticket_day_running(support_tickets)
    hit = F.when(is_frustrated(F.col("running_csat"), F.col("running_escalations")),
                 F.col("day"))
    per = running.groupBy("account_id").agg(F.min(hit).alias("_first_hit"),
                                            F.max("day").alias("_last"))
    per = per.select("account_id", F.col("_first_hit").isNotNull().alias("frustrated"),
                     F.coalesce("_first_hit", "_last").alias("_ref"))
    ev = (churn_events.where((F.col("is_reactivation") == F.lit(False))
                             & F.col("churn_date").isNotNull())
          .select("account_id", "churn_date"))
    churned = per.join(ev, "account_id").where(
        (F.col("churn_date") >= F.col("_ref"))
        & (F.col("churn_date") <= F.date_add("_ref", window_days))
    ).select("account_id").distinct().withColumn("_churned", F.lit(True))
    j = per.join(churned, "account_id", "left")
    g = j.groupBy("frustrated").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(F.coalesce(F.col("_churned"), F.lit(False))).alias("churned_accounts"))
    return g.withColumn("churn_rate", safe_ratio("churned_accounts", "accounts"))


# Ticket priorities counted as high priority.
HIGH_PRIORITIES = ("high", "urgent")


def priority_share(accounts: DataFrame, support_tickets: DataFrame) -> DataFrame:
    """High-priority share per industry and tier against the overall share."""
    t = _tickets_with_account(accounts, support_tickets, "industry", "plan_tier")
    high = F.col("priority").isin(list(HIGH_PRIORITIES))
    overall = t.agg(safe_ratio(F.count_if(high), F.count(F.lit(1)))).scalar()
    g = t.groupBy("industry", "plan_tier").agg(F.count(F.lit(1)).alias("tickets"),
                                               F.count_if(high).alias("high_tickets"))
    share = safe_ratio("high_tickets", "tickets")
    return g.select("industry", "plan_tier", "tickets", "high_tickets",
                    share.alias("high_share"), F.try_divide(share, overall).alias("ratio"))


def seat_band(seats: F.Column) -> F.Column:
    """Account size band from its seat count; NULL seats give a NULL band."""
    return (F.when(seats.isNull(), F.lit(None).cast("string"))
            .when(seats < 10, "1-9").when(seats < 50, "10-49").when(seats < 250, "50-249")
            .otherwise("250+"))


def support_latency(accounts: DataFrame, support_tickets: DataFrame) -> DataFrame:
    """Mean, median and 90th percentile of response and resolution times, exactly."""
    t = _tickets_with_account(accounts, support_tickets, "seats", "plan_tier").withColumn(
        "seat_band", seat_band(F.col("seats")))
    times = {"response": "first_response_time_minutes", "resolution": "resolution_time_hours"}
    groups = ["seat_band", "plan_tier"]
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("measure"), F.col(c).cast("double").alias("time"))
                               for name, c in times.items()]))
    found = exact_quantiles(t.select(*groups, each.alias("t")).select(*groups, "t.*"), [*groups, "measure"], "time",
                            {"median": 0.5, "p90": 0.9})
    wide = found.groupBy(*[F.col(c).alias(f"_{c}") for c in groups]).agg(*[
        F.max(F.when(F.col("measure") == name, F.col(q))).alias(f"{name}_{q}") for name in times for q in ("median", "p90")])
    means = t.groupBy(*groups).agg(F.count(F.lit(1)).alias("tickets"),
                                   *[F.avg(c).alias(f"{name}_mean") for name, c in times.items()])
    return means.join(wide, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in groups], "left").select(
        *groups, "tickets", *[f"{name}_{x}" for name in times for x in ("mean", "median", "p90")])


# Priorities that get a forecast, and the default number of future weeks.
FORECAST_PRIORITIES = ("low", "medium", "high", "urgent")
FORECAST_HORIZON = 8


def support_forecast(support_tickets: DataFrame, as_of: dt.date | str | None = None,
                     horizon: int = FORECAST_HORIZON) -> DataFrame:
    """Least-squares trend of weekly ticket counts per priority, projected ahead.

    With weeks indexed 0..N-1 and empty weeks counting zero, the fit needs
    only each priority's ticket count and the sum of its tickets' week
    indexes; the sums over the indexes themselves are closed forms. Week
    numbers are counted from a fixed Monday, so one pass over the tickets
    yields every sum together with the first week, with no dense week grid
    and no second pass.
    """
    day = as_of_literal(as_of)
    t = support_tickets.where(F.col("submitted_at").isNotNull())
    epoch = F.lit(dt.date(1970, 1, 5))  # a Monday
    week_no = (F.datediff(F.trunc("submitted_at", "week"), epoch) / 7).cast("long")
    last_no = (F.datediff(F.trunc(day, "week"), epoch) / 7).cast("long")
    in_range = week_no <= last_no
    sums = t.agg(
        F.min(week_no).alias("w0"),
        *[F.struct(F.count_if(in_range & (F.col("priority") == p)).cast("double").alias("sy"),
                   F.coalesce(F.sum(F.when(in_range & (F.col("priority") == p), week_no)),
                              F.lit(0)).cast("double").alias("s_abs")).alias(f"p{i}")
          for i, p in enumerate(FORECAST_PRIORITIES)])
    n = (last_no - F.col("w0") + 1).cast("double")
    rows = sums.where(F.col("w0").isNotNull()).select(
        "w0", n.alias("n"), F.explode(F.array(*[
            F.struct(F.lit(p).alias("priority"), F.col(f"p{i}.sy").alias("sy"),
                     (F.col(f"p{i}.s_abs") - F.col(f"p{i}.sy") * F.col("w0")).alias("sxy"))
            for i, p in enumerate(FORECAST_PRIORITIES)])).alias("r"))
    sx = F.col("n") * (F.col("n") - 1) / 2
    sxx = (F.col("n") - 1) * F.col("n") * (2 * F.col("n") - 1) / 6
    slope = F.try_divide(F.col("n") * F.col("r.sxy") - sx * F.col("r.sy"),
                         F.col("n") * sxx - sx * sx)
    fit = rows.where(F.col("n") >= 1).select(
        F.col("r.priority").alias("priority"), "w0", "n", slope.alias("b"),
        ((F.col("r.sy") - slope * sx) / F.col("n")).alias("a"))
    future = fit.select("priority", "w0", "a", "b", F.explode(F.sequence(
        F.col("n").cast("int"), (F.col("n") + horizon - 1).cast("int"))).alias("i"))
    week_start = F.date_add(epoch, ((F.col("w0") + F.col("i")) * 7).cast("int"))
    return future.select("priority", week_start.alias("week_start"),
                         (F.col("a") + F.col("b") * F.col("i")).alias("forecast"))


def account_health(accounts: DataFrame, subscriptions: DataFrame, feature_usage: DataFrame,
                   support_tickets: DataFrame) -> DataFrame:
    """Support and product-usage totals side by side for every account."""
    tickets = support_tickets.groupBy("account_id").agg(
        F.count("ticket_id").alias("total_support_tickets"),
        count_when(F.col("escalation_flag")).alias("total_escalated_tickets"),
        safe_ratio(F.sum("satisfaction_score"), F.count("satisfaction_score"))
        .alias("average_satisfaction_score"))
    per_sub = feature_usage.groupBy("subscription_id", "usage_date", "feature_name").agg(
        F.sum("usage_count").alias("_u"), F.sum("usage_duration_secs").alias("_d"),
        F.sum("error_count").alias("_e"))
    usage = (per_sub.join(subscriptions.select("subscription_id", "account_id"),
                          "subscription_id", "inner")
             .groupBy("account_id").agg(
                 F.sum("_u").alias("total_usage_count"),
                 F.sum("_d").alias("total_usage_duration_secs"),
                 F.sum("_e").alias("total_error_count"),
                 F.size(F.collect_set("usage_date")).cast("long").alias("active_days"),
                 F.size(F.collect_set("feature_name")).cast("long").alias("features_used")))
    j = (accounts.select("account_id").join(tickets, "account_id", "left")
         .join(usage, "account_id", "left"))
    zero = F.lit(0).cast("long")
    counts = ["total_support_tickets", "total_escalated_tickets", "total_usage_count",
              "total_usage_duration_secs", "total_error_count", "active_days", "features_used"]
    return j.select("account_id",
                    *[F.coalesce(F.col(c), zero).alias(c) if c in counts else F.col(c)
                      for c in ["total_support_tickets", "total_escalated_tickets",
                                "average_satisfaction_score", *counts[2:]]])


def ticket_backlog_daily(support_tickets: DataFrame,
                         as_of: dt.date | str | None = None) -> DataFrame:
    """Tickets opened, closed and still open at each day's end, per priority.

    Openings and closings become signed deltas per (priority, day); a dense
    day grid per priority value (bounded by the calendar span) carries the
    running open count across quiet days.
    """
    day = as_of_literal(as_of)
    t = support_tickets.where(F.col("submitted_at").isNotNull()).select(
        "priority", "submitted_at", F.to_date("closed_at").alias("close_day"))
    first = t.agg(F.min("submitted_at")).scalar()
    closes_in_order = F.col("close_day").isNotNull() & (F.col("close_day") >= F.col("submitted_at"))
    rows = F.array(
        F.struct(F.col("submitted_at").alias("day"), F.lit(1).alias("o"), F.lit(0).alias("c"),
                 F.when(~F.coalesce(F.col("close_day") < F.col("submitted_at"), F.lit(False)), 1)
                 .otherwise(0).alias("d")),
        F.struct(F.col("close_day").alias("day"), F.lit(0).alias("o"), F.lit(1).alias("c"),
                 F.when(closes_in_order, -1).otherwise(0).alias("d")))
    events = (t.select("priority", F.explode(rows).alias("e"))
              .where(F.col("e.day").isNotNull() & (F.col("e.day") <= day))
              .groupBy("priority", F.col("e.day").alias("day"))
              .agg(F.sum("e.o").cast("long").alias("opened"),
                   F.sum("e.c").cast("long").alias("closed"),
                   F.sum("e.d").cast("long").alias("_delta")))
    grid = (t.select("priority").distinct()
            .select("priority", F.explode(F.sequence(F.lit(first), day)).alias("day")))
    both = grid.join(events, grid["priority"].eqNullSafe(events["priority"])
                     & (grid["day"] == events["day"]), "left").select(
        grid["priority"], grid["day"], "opened", "closed", "_delta")
    w = (Window.partitionBy("priority").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    zero = F.lit(0).cast("long")
    out = both.select(
        "day", "priority", F.coalesce("opened", zero).alias("opened"),
        F.coalesce("closed", zero).alias("closed"),
        F.sum(F.coalesce("_delta", zero)).over(w).alias("open_at_end"))
    return out.where((F.col("opened") != 0) | (F.col("closed") != 0)
                     | (F.col("open_at_end") != 0))


# Requested percentiles and the sketch accuracy: a relative rank error of
# 1/10000 keeps every estimate far inside a 1% rank band.
LATENCY_QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10000


def approx_latency_quantiles(support_tickets: DataFrame) -> DataFrame:
    """Approximate resolution-time percentiles per priority, in one pass."""
    h = F.col("resolution_time_hours")
    g = support_tickets.where(h.isNotNull()).groupBy("priority").agg(
        F.count(h).alias("n"),
        F.percentile_approx(h, list(LATENCY_QUANTILES), QUANTILE_ACCURACY).alias("_q"))
    return g.select("priority", "n", F.col("_q")[0].alias("p50_hours"),
                    F.col("_q")[1].alias("p90_hours"), F.col("_q")[2].alias("p99_hours"))


# Service targets per priority: minutes to first response, hours to resolution.
SERVICE_TARGETS = {"urgent": (30, 24), "high": (60, 48), "medium": (120, 72), "low": (240, 120)}


def support_backlog_sla(support_tickets: DataFrame,
                        targets: Mapping[str, tuple[float, float]] = SERVICE_TARGETS) -> DataFrame:
    """Share of tickets answered and resolved within their priority's targets, per week.

    Unanswered and open tickets count as late. Priorities without a target get
    their ticket count only.
    """
    def within(column: str, which: int) -> F.Column:
        hit = F.lit(False)
        for priority, limits in targets.items():
            hit = hit | ((F.col("priority") == priority) & (F.col(column) <= limits[which]))
        return hit

    answered, resolved = within("first_response_time_minutes", 0), within("resolution_time_hours", 1)
    weekly = support_tickets.groupBy(F.trunc("submitted_at", "week").alias("week_start"), "priority").agg(
        F.count(F.lit(1)).alias("tickets"), F.count_if(answered).alias("answered"),
        F.count_if(resolved).alias("resolved"), F.count_if(answered & resolved).alias("both"))
    has_target = F.col("priority").isin(list(targets))
    kinds = ["answered", "resolved", "both"]
    return weekly.select(
        "week_start", "priority", "tickets",
        *[F.when(has_target, F.col(k)).alias(f"{k}_in_time") for k in kinds],
        *[F.when(has_target, safe_ratio(k, "tickets")).alias(f"{k}_share") for k in kinds])


def account_health_score(movements: DataFrame, subscriptions: DataFrame, feature_usage: DataFrame,
                         support_tickets: DataFrame, as_of: dt.date | str | None = None,
                         weights: Sequence[float] = (1, 1, 1, 1)) -> DataFrame:
    """One health score from 0 to 100 per account and month of ``mrr_movements``.

    It is the weighted mean of four parts from 0 to 1: usage against the month
    before, ticket load, satisfaction, and MRR against the month before.
    ``weights`` are in that order; a month without satisfaction scores leaves
    that part out.
    """
    day = as_of_literal(as_of)
    used = (feature_usage.where(F.col("usage_date") <= day)
            .groupBy("subscription_id", F.trunc("usage_date", "month").alias("month"))
            .agg(F.coalesce(F.sum("usage_count"), F.lit(0).cast("long")).alias("n"))
            .join(subscriptions.select("subscription_id", "account_id"), "subscription_id"))
    # Each month's uses count for the month itself and, as earlier ones, for the next.
    usage = (used.select("account_id", F.explode(F.array(
        F.struct("month", F.col("n").alias("now"), F.lit(0).cast("long").alias("before")),
        F.struct(F.add_months("month", 1).alias("month"), F.lit(0).cast("long").alias("now"),
                 F.col("n").alias("before")))).alias("u"))
        .groupBy("account_id", F.col("u.month").alias("month"))
        .agg(F.sum("u.now").alias("now"), F.sum("u.before").alias("before")))
    tickets = (support_tickets.where(F.col("submitted_at") <= day)
               .groupBy("account_id", F.trunc("submitted_at", "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("tickets"), F.avg("satisfaction_score").alias("csat")))

    def limited(value: F.Column) -> F.Column:
        return F.when(value.isNotNull(), F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0)))

    def share(part: str, other: str) -> F.Column:
        return limited(F.coalesce(safe_ratio(part, F.col(part) + F.col(other)), F.lit(0.0)))

    parts = {
        "usage_part": share("now", "before"),
        "ticket_part": 1 / (1 + F.coalesce("tickets", F.lit(0)).cast("double")),
        "csat_part": limited((F.col("csat") - 1) / 4),
        "mrr_part": share("closing_mrr", "opening_mrr"),
    }
    rows = (movements.join(usage, ["account_id", "month"], "left")
            .join(tickets, ["account_id", "month"], "left")
            .select("account_id", "month", *[value.alias(name) for name, value in parts.items()]))
    total, weight = F.lit(0.0), F.lit(0.0)
    for name, w in zip(parts, weights):
        total += F.coalesce(F.col(name) * float(w), F.lit(0.0))
        weight += F.when(F.col(name).isNotNull(), float(w)).otherwise(0.0)
    return rows.withColumn("health_score", F.try_divide(total * 100, weight))
