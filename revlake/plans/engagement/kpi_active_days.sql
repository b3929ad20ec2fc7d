-- Distinct usage days, subscriptions and rows per account and Monday-start week.
SELECT s.account_id, CAST(date_trunc('week', u.usage_date) AS DATE) AS week_start,
       CAST(count(DISTINCT u.usage_date) AS BIGINT) AS active_days,
       CAST(count(DISTINCT u.subscription_id) AS BIGINT) AS active_subscriptions,
       CAST(count(*) AS BIGINT) AS usage_rows
FROM feature_usage u JOIN subscriptions s ON s.subscription_id = u.subscription_id
WHERE u.usage_date IS NOT NULL
GROUP BY s.account_id, week_start
