-- Share of each signup cohort holding an active subscription k months on.
WITH acc AS (
  SELECT account_id, CAST(date_trunc('month', signup_date) AS DATE) AS cm
  FROM accounts WHERE signup_date IS NOT NULL
), grid AS (
  SELECT account_id, cm,
         CAST(unnest(generate_series(cm, DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS m
  FROM acc WHERE cm <= DATE '2025-12-31'
), r AS (
  SELECT g.account_id, g.cm, g.m, count(s.subscription_id) > 0 AS ret
  FROM grid g LEFT JOIN subscriptions s
    ON s.account_id = g.account_id AND s.start_date <= least(last_day(g.m), DATE '2025-12-31')
   AND (s.end_date IS NULL OR s.end_date > least(last_day(g.m), DATE '2025-12-31'))
  GROUP BY g.account_id, g.cm, g.m
)
SELECT cm AS cohort_month, CAST(date_diff('month', cm, m) AS INTEGER) AS months_since_signup,
       CAST(count(*) AS BIGINT) AS cohort_accounts,
       CAST(count(*) FILTER (WHERE ret) AS BIGINT) AS retained_accounts,
       CAST(count(*) FILTER (WHERE ret) AS DOUBLE) / count(*) AS retention
FROM r GROUP BY cm, m
