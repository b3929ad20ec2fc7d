-- Rows per validation outcome of each raw table; the first failed rule wins.
WITH acc AS (
  SELECT CASE WHEN account_id IS NULL OR count(*) OVER (PARTITION BY account_id) > 1
              THEN 'bad_key' ELSE 'valid' END AS outcome
  FROM accounts
), sub AS (
  SELECT CASE WHEN s.subscription_id IS NULL
                   OR count(*) OVER (PARTITION BY s.subscription_id) > 1 THEN 'bad_key'
              WHEN s.account_id IS NULL OR NOT EXISTS
                   (SELECT 1 FROM accounts a WHERE a.account_id = s.account_id) THEN 'orphan'
              WHEN s.end_date < s.start_date THEN 'bad_dates'
              ELSE 'valid' END AS outcome
  FROM subscriptions s
), use AS (
  SELECT CASE WHEN u.usage_id IS NULL THEN 'bad_key'
              WHEN u.subscription_id IS NULL OR NOT EXISTS
                   (SELECT 1 FROM subscriptions s WHERE s.subscription_id = u.subscription_id)
                THEN 'orphan'
              ELSE 'valid' END AS outcome
  FROM feature_usage u
), tkt AS (
  SELECT CASE WHEN t.ticket_id IS NULL OR count(*) OVER (PARTITION BY t.ticket_id) > 1
                THEN 'bad_key'
              WHEN t.account_id IS NULL OR NOT EXISTS
                   (SELECT 1 FROM accounts a WHERE a.account_id = t.account_id) THEN 'orphan'
              ELSE 'valid' END AS outcome
  FROM support_tickets t
), chn AS (
  SELECT CASE WHEN c.churn_event_id IS NULL
                   OR count(*) OVER (PARTITION BY c.churn_event_id) > 1 THEN 'bad_key'
              WHEN c.account_id IS NULL OR NOT EXISTS
                   (SELECT 1 FROM accounts a WHERE a.account_id = c.account_id) THEN 'orphan'
              ELSE 'valid' END AS outcome
  FROM churn_events c
), all_rows AS (
  SELECT 'accounts' AS table_name, outcome FROM acc
  UNION ALL SELECT 'subscriptions', outcome FROM sub
  UNION ALL SELECT 'feature_usage', outcome FROM use
  UNION ALL SELECT 'support_tickets', outcome FROM tkt
  UNION ALL SELECT 'churn_events', outcome FROM chn
)
SELECT table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE outcome = 'valid') AS BIGINT) AS rows_valid,
       CAST(count(*) FILTER (WHERE outcome = 'bad_key') AS BIGINT) AS rows_bad_key,
       CAST(count(*) FILTER (WHERE outcome = 'orphan') AS BIGINT) AS rows_orphan,
       CAST(count(*) FILTER (WHERE outcome = 'bad_dates') AS BIGINT) AS rows_bad_dates
FROM all_rows GROUP BY table_name
