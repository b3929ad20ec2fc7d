-- Monthly logo churn from a dense account-by-month grid of active subscriptions.
WITH grid AS (
  SELECT account_id,
         CAST(unnest(generate_series(m0, DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS month
  FROM (SELECT account_id, CAST(date_trunc('month', min(start_date)) AS DATE) AS m0
        FROM subscriptions WHERE start_date IS NOT NULL GROUP BY account_id)
  WHERE m0 <= DATE '2025-12-31'
), act AS (
  SELECT g.account_id, g.month, count(s.subscription_id) AS n
  FROM grid g LEFT JOIN subscriptions s
    ON s.account_id = g.account_id AND s.start_date <= least(last_day(g.month), DATE '2025-12-31')
   AND (s.end_date IS NULL OR s.end_date > least(last_day(g.month), DATE '2025-12-31'))
  GROUP BY g.account_id, g.month
), w AS (
  SELECT month, coalesce(lag(n) OVER (PARTITION BY account_id ORDER BY month), 0) > 0 AS op,
         n > 0 AS cl
  FROM act
)
SELECT month, CAST(count(*) FILTER (WHERE op) AS BIGINT) AS active_base,
       CAST(count(*) FILTER (WHERE op AND NOT cl) AS BIGINT) AS lost,
       CAST(count(*) FILTER (WHERE op AND NOT cl) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE op), 0) AS logo_churn
FROM w GROUP BY month
