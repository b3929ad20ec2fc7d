-- ARPU times mean subscription lifetime in months, per account plan tier.
WITH s AS (
  SELECT a.plan_tier, s.account_id, s.mrr_amount, s.start_date, s.end_date, s.churn_flag
  FROM subscriptions s JOIN accounts a ON a.account_id = s.account_id
), g AS (
  SELECT plan_tier,
         CAST(sum(mrr_amount) FILTER (WHERE end_date IS NULL AND churn_flag = false) AS DOUBLE)
           / nullif(count(DISTINCT account_id) FILTER (WHERE end_date IS NULL AND churn_flag = false), 0)
           AS arpu,
         avg(date_diff('month', start_date, end_date))
           FILTER (WHERE start_date IS NOT NULL AND end_date IS NOT NULL) AS mean_lifetime_months,
         CAST(count(*) FILTER (WHERE start_date IS NOT NULL AND end_date IS NOT NULL) AS BIGINT)
           AS ended_subscriptions
  FROM s GROUP BY plan_tier
)
SELECT plan_tier, arpu, mean_lifetime_months, ended_subscriptions,
       arpu * mean_lifetime_months AS ltv
FROM g
