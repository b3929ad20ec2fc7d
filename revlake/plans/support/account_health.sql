-- Support and product-usage totals side by side for every account.
WITH t AS (
  SELECT account_id, count(*) AS n, count(*) FILTER (WHERE escalation_flag) AS esc,
         sum(satisfaction_score) / nullif(count(satisfaction_score), 0) AS sat
  FROM support_tickets GROUP BY account_id
), u AS (
  SELECT s.account_id, sum(u.usage_count) AS uc, sum(u.usage_duration_secs) AS ud,
         sum(u.error_count) AS ue, count(DISTINCT u.usage_date) AS days,
         count(DISTINCT u.feature_name) AS feats
  FROM feature_usage u JOIN subscriptions s ON s.subscription_id = u.subscription_id
  GROUP BY s.account_id
)
SELECT a.account_id, CAST(coalesce(t.n, 0) AS BIGINT) AS total_support_tickets,
       CAST(coalesce(t.esc, 0) AS BIGINT) AS total_escalated_tickets,
       t.sat AS average_satisfaction_score,
       CAST(coalesce(u.uc, 0) AS BIGINT) AS total_usage_count,
       CAST(coalesce(u.ud, 0) AS BIGINT) AS total_usage_duration_secs,
       CAST(coalesce(u.ue, 0) AS BIGINT) AS total_error_count,
       CAST(coalesce(u.days, 0) AS BIGINT) AS active_days,
       CAST(coalesce(u.feats, 0) AS BIGINT) AS features_used
FROM accounts a LEFT JOIN t ON t.account_id = a.account_id
LEFT JOIN u ON u.account_id = a.account_id
