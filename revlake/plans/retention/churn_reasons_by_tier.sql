-- Count, share and rank of churn reasons within each account plan tier.
WITH g AS (
  SELECT a.plan_tier, c.reason_code, count(*) AS events
  FROM churn_events c JOIN accounts a ON a.account_id = c.account_id
  WHERE c.is_reactivation = false GROUP BY a.plan_tier, c.reason_code
)
SELECT plan_tier, reason_code, CAST(events AS BIGINT) AS events,
       CAST(events AS DOUBLE) / sum(events) OVER (PARTITION BY plan_tier) AS share,
       CAST(rank() OVER (PARTITION BY plan_tier ORDER BY events DESC) AS INTEGER) AS reason_rank
FROM g
