-- Distinct usage days and usage rows per subscription and Monday-start week.
SELECT subscription_id, CAST(date_trunc('week', usage_date) AS DATE) AS week_start,
       CAST(count(DISTINCT usage_date) AS BIGINT) AS active_days,
       CAST(count(*) AS BIGINT) AS usage_rows
FROM feature_usage
WHERE usage_date IS NOT NULL AND subscription_id IS NOT NULL
GROUP BY subscription_id, week_start
