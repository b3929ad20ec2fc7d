-- Tickets, lifetime spend and open-subscription status per account.
WITH t AS (
  SELECT account_id, count(*) AS n FROM support_tickets GROUP BY account_id
), s AS (
  SELECT account_id,
         sum(mrr_amount * date_diff('month', start_date, coalesce(end_date, DATE '2025-12-31'))) AS ltv,
         count(*) AS subs, count(*) FILTER (WHERE end_date IS NULL) AS open
  FROM subscriptions GROUP BY account_id
)
SELECT a.account_id, a.account_name, a.plan_tier,
       CAST(coalesce(t.n, 0) AS BIGINT) AS total_support_tickets,
       CAST(s.ltv AS BIGINT) AS lifetime_spend, CAST(coalesce(s.subs, 0) AS BIGINT) AS subscriptions,
       CAST(coalesce(s.open, 0) AS BIGINT) AS open_subscriptions,
       CASE WHEN coalesce(s.open, 0) > 0 THEN 'active' ELSE 'inactive' END AS status
FROM accounts a LEFT JOIN t ON t.account_id = a.account_id
LEFT JOIN s ON s.account_id = a.account_id
