-- Current MRR per plan tier over open, unchurned subscriptions.
SELECT plan_tier, CAST(coalesce(sum(mrr_amount), 0) AS BIGINT) AS mrr,
       CAST(count(*) AS BIGINT) AS subscriptions,
       CAST(count(DISTINCT account_id) AS BIGINT) AS accounts
FROM subscriptions WHERE end_date IS NULL AND churn_flag = false
GROUP BY plan_tier
