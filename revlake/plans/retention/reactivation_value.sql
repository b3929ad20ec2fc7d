-- Reactivated accounts against the rest: count, open share, mean lifetime value.
WITH r AS (
  SELECT account_id, bool_or(is_reactivation) AS r FROM churn_events GROUP BY account_id
), v AS (
  SELECT a.account_id,
         sum(s.mrr_amount * date_diff('month', s.start_date, coalesce(s.end_date, DATE '2025-12-31'))) AS ltv,
         count(*) FILTER (WHERE s.subscription_id IS NOT NULL AND s.end_date IS NULL) AS open
  FROM accounts a LEFT JOIN subscriptions s ON s.account_id = a.account_id
  GROUP BY a.account_id
)
SELECT coalesce(r.r, false) AS reactivated, CAST(count(*) AS BIGINT) AS accounts,
       CAST(count(*) FILTER (WHERE v.open > 0) AS DOUBLE) / count(*) AS open_share,
       avg(v.ltv) AS mean_lifetime_value
FROM accounts a LEFT JOIN r ON r.account_id = a.account_id
LEFT JOIN v ON v.account_id = a.account_id
GROUP BY coalesce(r.r, false)
