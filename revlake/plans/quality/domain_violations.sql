-- Values outside the documented categorical domains.
SELECT 'accounts' AS table_name, 'referral_source' AS column_name, referral_source AS bad_value,
       CAST(count(*) AS BIGINT) AS n_rows
FROM accounts WHERE referral_source NOT IN ('organic', 'ads', 'event', 'partner', 'other')
GROUP BY referral_source
UNION ALL
SELECT 'accounts', 'plan_tier', plan_tier, CAST(count(*) AS BIGINT)
FROM accounts WHERE plan_tier NOT IN ('Basic', 'Pro', 'Enterprise') GROUP BY plan_tier
UNION ALL
SELECT 'subscriptions', 'plan_tier', plan_tier, CAST(count(*) AS BIGINT)
FROM subscriptions WHERE plan_tier NOT IN ('Basic', 'Pro', 'Enterprise') GROUP BY plan_tier
UNION ALL
SELECT 'subscriptions', 'billing_frequency', billing_frequency, CAST(count(*) AS BIGINT)
FROM subscriptions WHERE billing_frequency NOT IN ('monthly', 'annual') GROUP BY billing_frequency
UNION ALL
SELECT 'support_tickets', 'priority', priority, CAST(count(*) AS BIGINT)
FROM support_tickets WHERE priority NOT IN ('low', 'medium', 'high', 'urgent') GROUP BY priority
UNION ALL
SELECT 'churn_events', 'reason_code', reason_code, CAST(count(*) AS BIGINT)
FROM churn_events
WHERE reason_code NOT IN ('budget', 'competitor', 'features', 'pricing', 'support', 'unknown')
GROUP BY reason_code
UNION ALL
SELECT 'support_tickets', 'satisfaction_score', CAST(satisfaction_score AS VARCHAR),
       CAST(count(*) AS BIGINT)
FROM support_tickets WHERE satisfaction_score < 1 OR satisfaction_score > 5
GROUP BY satisfaction_score
