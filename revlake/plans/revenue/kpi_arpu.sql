-- MRR per paying account by account industry and subscription plan tier.
SELECT a.industry, s.plan_tier, CAST(sum(s.mrr_amount) AS BIGINT) AS mrr,
       CAST(count(DISTINCT s.account_id) AS BIGINT) AS accounts,
       CAST(sum(s.mrr_amount) AS DOUBLE) / count(DISTINCT s.account_id) AS arpu
FROM subscriptions s JOIN accounts a ON a.account_id = s.account_id
WHERE s.end_date IS NULL AND s.churn_flag = false
GROUP BY a.industry, s.plan_tier
