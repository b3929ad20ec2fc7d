-- Churn rate by seconds of use in the first 30 days after signup.
WITH acc AS (
  SELECT account_id, signup_date FROM accounts WHERE signup_date IS NOT NULL
), e AS (
  SELECT acc.account_id, sum(coalesce(u.usage_duration_secs, 0)) AS x
  FROM acc JOIN subscriptions s ON s.account_id = acc.account_id
  JOIN feature_usage u ON u.subscription_id = s.subscription_id
  WHERE u.usage_date BETWEEN acc.signup_date AND acc.signup_date + 29
  GROUP BY acc.account_id
), ch AS (
  SELECT DISTINCT account_id FROM churn_events WHERE is_reactivation = false
), b AS (
  SELECT CASE WHEN coalesce(e.x, 0) < 1 THEN '0' WHEN e.x < 3600 THEN '1-3599'
              WHEN e.x < 36000 THEN '3600-35999' WHEN e.x < 180000 THEN '36000-179999' ELSE '180000+' END AS usage_bucket,
         ch.account_id IS NOT NULL AS churned
  FROM acc LEFT JOIN e ON e.account_id = acc.account_id
  LEFT JOIN ch ON ch.account_id = acc.account_id
)
SELECT usage_bucket, CAST(count(*) AS BIGINT) AS accounts,
       CAST(count(*) FILTER (WHERE churned) AS BIGINT) AS churned_accounts,
       CAST(count(*) FILTER (WHERE churned) AS DOUBLE) / count(*) AS churn_rate
FROM b GROUP BY usage_bucket
