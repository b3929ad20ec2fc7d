-- ARPU per industry and plan tier, industry subtotals and the grand total.
SELECT a.industry, s.plan_tier, CAST(GROUPING(a.industry, s.plan_tier) AS INTEGER) AS grouping_level,
       CAST(sum(s.mrr_amount) AS BIGINT) AS mrr,
       CAST(count(DISTINCT s.account_id) AS BIGINT) AS accounts,
       CAST(sum(s.mrr_amount) AS DOUBLE) / count(DISTINCT s.account_id) AS arpu
FROM subscriptions s JOIN accounts a ON a.account_id = s.account_id
WHERE s.end_date IS NULL AND s.churn_flag = false
GROUP BY ROLLUP (a.industry, s.plan_tier)
