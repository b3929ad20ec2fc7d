-- Distinct account-days with usage (known subscription), a ticket or a churn.
SELECT s.account_id, u.usage_date AS activity_date
FROM feature_usage u JOIN subscriptions s ON s.subscription_id = u.subscription_id
UNION
SELECT account_id, submitted_at FROM support_tickets
UNION
SELECT account_id, churn_date FROM churn_events WHERE is_reactivation = false
