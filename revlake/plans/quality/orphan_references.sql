-- Child key values that match no parent row, with the number of rows carrying each.
SELECT 'subscriptions' AS child_table, 'account_id' AS fk_column, account_id AS fk_value,
       CAST(count(*) AS BIGINT) AS n_rows
FROM subscriptions c WHERE account_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM accounts p WHERE p.account_id = c.account_id)
GROUP BY account_id
UNION ALL
SELECT 'feature_usage', 'subscription_id', subscription_id, CAST(count(*) AS BIGINT)
FROM feature_usage c WHERE subscription_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM subscriptions p WHERE p.subscription_id = c.subscription_id)
GROUP BY subscription_id
UNION ALL
SELECT 'support_tickets', 'account_id', account_id, CAST(count(*) AS BIGINT)
FROM support_tickets c WHERE account_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM accounts p WHERE p.account_id = c.account_id)
GROUP BY account_id
UNION ALL
SELECT 'churn_events', 'account_id', account_id, CAST(count(*) AS BIGINT)
FROM churn_events c WHERE account_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM accounts p WHERE p.account_id = c.account_id)
GROUP BY account_id
