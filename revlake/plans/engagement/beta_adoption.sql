-- Accounts using each feature per month, and those using it while flagged beta.
SELECT u.feature_name, CAST(date_trunc('month', u.usage_date) AS DATE) AS month,
       CAST(count(DISTINCT s.account_id) AS BIGINT) AS users,
       CAST(count(DISTINCT s.account_id) FILTER (WHERE u.is_beta_feature) AS BIGINT) AS beta_users,
       CAST(count(DISTINCT s.account_id) FILTER (WHERE u.is_beta_feature) AS DOUBLE)
         / count(DISTINCT s.account_id) AS beta_share,
       CAST(count(*) FILTER (WHERE u.is_beta_feature) AS BIGINT) AS beta_rows
FROM feature_usage u JOIN subscriptions s ON s.subscription_id = u.subscription_id
WHERE u.feature_name IS NOT NULL AND u.usage_date IS NOT NULL
GROUP BY u.feature_name, month
