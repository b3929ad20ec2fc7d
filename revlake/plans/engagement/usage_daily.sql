-- Daily uses, seconds, errors and distinct accounts per feature.
SELECT u.usage_date, u.feature_name, CAST(count(*) AS BIGINT) AS usage_rows,
       CAST(sum(u.usage_count) AS BIGINT) AS uses,
       CAST(sum(u.usage_duration_secs) AS BIGINT) AS duration_secs,
       CAST(sum(u.error_count) AS BIGINT) AS errors,
       CAST(count(DISTINCT s.account_id) AS BIGINT) AS accounts
FROM feature_usage u LEFT JOIN subscriptions s ON s.subscription_id = u.subscription_id
GROUP BY u.usage_date, u.feature_name
