-- Health score per account and month with equal weights, as of 2025-12-31.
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
), used AS (
  SELECT s.account_id, CAST(date_trunc('month', u.usage_date) AS DATE) AS month,
         coalesce(sum(u.usage_count), 0) AS n
  FROM feature_usage u JOIN subscriptions s USING (subscription_id)
  WHERE u.usage_date <= DATE '2025-12-31' GROUP BY ALL
), asked AS (
  SELECT account_id, CAST(date_trunc('month', submitted_at) AS DATE) AS month, count(*) AS n,
         avg(satisfaction_score) AS csat
  FROM support_tickets WHERE submitted_at <= DATE '2025-12-31' GROUP BY ALL
), parts AS (
  SELECT mv.account_id, mv.month,
         greatest(0, least(1, coalesce(coalesce(u.n, 0) / nullif(coalesce(u.n, 0) + coalesce(p.n, 0), 0), 0))) AS usage_part,
         1 / (1 + coalesce(t.n, 0)) AS ticket_part,
         CASE WHEN t.csat IS NOT NULL THEN greatest(0, least(1, (t.csat - 1) / 4)) END AS csat_part,
         greatest(0, least(1, coalesce(closing_mrr / nullif(opening_mrr + closing_mrr, 0), 0))) AS mrr_part
  FROM mv
  LEFT JOIN used u ON u.account_id = mv.account_id AND u.month = mv.month
  LEFT JOIN used p ON p.account_id = mv.account_id AND p.month = mv.month - INTERVAL 1 MONTH
  LEFT JOIN asked t ON t.account_id = mv.account_id AND t.month = mv.month
)
SELECT *, 100 * (usage_part + ticket_part + coalesce(csat_part, 0) + mrr_part)
          / CASE WHEN csat_part IS NULL THEN 3 ELSE 4 END AS health_score
FROM parts
