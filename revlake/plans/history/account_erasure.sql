-- Rows per table that go with the accounts whose last change is a delete.
WITH gone AS (
  SELECT account_id FROM account_updates GROUP BY account_id
  HAVING arg_max(op, (changed_at, change_id)) = 'delete'
), marked AS (
  SELECT 'accounts' AS t, account_id IN (FROM gone) AS erased FROM accounts
  UNION ALL SELECT 'subscriptions', account_id IN (FROM gone) FROM subscriptions
  UNION ALL SELECT 'feature_usage', subscription_id IN (
    SELECT subscription_id FROM subscriptions WHERE account_id IN (FROM gone)) FROM feature_usage
  UNION ALL SELECT 'support_tickets', account_id IN (FROM gone) FROM support_tickets
  UNION ALL SELECT 'churn_events', account_id IN (FROM gone) FROM churn_events
  UNION ALL SELECT 'account_updates', account_id IN (FROM gone) FROM account_updates
)
SELECT t AS table_name, count(*) AS rows_before, count(*) FILTER (erased) AS rows_erased,
       count(*) FILTER (erased IS NOT TRUE) AS rows_kept
FROM marked GROUP BY t
