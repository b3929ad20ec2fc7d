-- Net revenue retention of accounts with opening MRR, per month, tier and industry.
WITH mv_grid AS (
  SELECT account_id,
         CAST(unnest(generate_series(m0, DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS month
  FROM (SELECT account_id, CAST(date_trunc('month', min(start_date)) AS DATE) AS m0
        FROM subscriptions WHERE start_date IS NOT NULL GROUP BY account_id)
  WHERE m0 <= DATE '2025-12-31'
), mv_close AS (
  SELECT g.account_id, g.month,
         CAST(coalesce(sum(coalesce(s.mrr_amount, 0)), 0) AS BIGINT) AS closing_mrr
  FROM mv_grid g
  LEFT JOIN subscriptions s
    ON s.account_id = g.account_id
   AND s.start_date <= least(last_day(g.month), DATE '2025-12-31')
   AND (s.end_date IS NULL OR s.end_date > least(last_day(g.month), DATE '2025-12-31'))
  GROUP BY g.account_id, g.month
), mv_w AS (
  SELECT account_id, month,
         coalesce(lag(closing_mrr) OVER (PARTITION BY account_id ORDER BY month), 0) AS opening_mrr,
         closing_mrr,
         coalesce(max(closing_mrr) OVER (PARTITION BY account_id ORDER BY month
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior_max
  FROM mv_close
), mv AS (
  SELECT account_id, month, CAST(opening_mrr AS BIGINT) AS opening_mrr, closing_mrr,
         CAST(closing_mrr - opening_mrr AS BIGINT) AS mrr_change,
         CASE WHEN opening_mrr = closing_mrr THEN 'unchanged'
              WHEN closing_mrr = 0 THEN 'churned'
              WHEN opening_mrr = 0 AND prior_max <= 0 THEN 'new'
              WHEN opening_mrr = 0 THEN 'reactivation'
              WHEN closing_mrr > opening_mrr THEN 'expansion'
              ELSE 'contraction' END AS movement
  FROM mv_w
)
SELECT mv.month, a.plan_tier, a.industry, CAST(sum(opening_mrr) AS BIGINT) AS opening_mrr,
       CAST(coalesce(sum(mrr_change) FILTER (WHERE movement = 'expansion'), 0) AS BIGINT) AS expansion_mrr,
       CAST(coalesce(sum(opening_mrr - closing_mrr) FILTER (WHERE movement = 'contraction'), 0) AS BIGINT) AS contraction_mrr,
       CAST(coalesce(sum(opening_mrr) FILTER (WHERE movement = 'churned'), 0) AS BIGINT) AS churned_mrr,
       CAST(sum(closing_mrr) AS DOUBLE) / sum(opening_mrr) AS nrr
FROM mv LEFT JOIN accounts a ON a.account_id = mv.account_id
WHERE opening_mrr > 0
GROUP BY mv.month, a.plan_tier, a.industry
