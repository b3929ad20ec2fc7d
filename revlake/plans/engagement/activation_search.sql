-- The early usage below which churn is highest, over every value that occurs.
WITH acc AS (
  SELECT account_id, signup_date,
         account_id IN (SELECT account_id FROM churn_events WHERE is_reactivation = false) AS churned
  FROM accounts WHERE signup_date IS NOT NULL
), e AS (
  SELECT acc.account_id, acc.churned, coalesce(sum(u.usage_count), 0) AS uses,
         coalesce(sum(u.usage_duration_secs), 0) AS secs
  FROM acc LEFT JOIN subscriptions s ON s.account_id = acc.account_id
  LEFT JOIN feature_usage u ON u.subscription_id = s.subscription_id
       AND u.usage_date BETWEEN acc.signup_date AND acc.signup_date + 29
  GROUP BY ALL
), v AS (
  SELECT 'usage_count' AS measure, uses AS x, churned FROM e
  UNION ALL SELECT 'usage_duration_secs', secs, churned FROM e
), t AS (SELECT DISTINCT measure, x AS t FROM v), s AS (
  SELECT t.measure, t.t, count(*) FILTER (WHERE x < t) AS n1, count(*) FILTER (WHERE x >= t) AS n2,
         count(*) FILTER (WHERE x < t AND churned) AS c1, count(*) FILTER (WHERE x >= t AND churned) AS c2
  FROM t JOIN v ON v.measure = t.measure GROUP BY ALL
), best AS (
  SELECT * FROM s WHERE n1 > 0 AND c1 * n2 > c2 * n1
  QUALIFY row_number() OVER (PARTITION BY measure ORDER BY
    CAST(c1 * n2 - c2 * n1 AS DOUBLE) * (c1 * n2 - c2 * n1) / (n1 * n2) DESC, t) = 1
)
SELECT m.measure, CAST(t AS BIGINT) AS threshold, n1 AS accounts_below, c1 / n1 AS churn_rate_below,
       n2 AS accounts_reaching, c2 / n2 AS churn_rate_reaching
FROM (VALUES ('usage_count'), ('usage_duration_secs')) m(measure) LEFT JOIN best ON best.measure = m.measure
