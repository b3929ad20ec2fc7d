-- MRR and paying accounts per signup cohort, channel and age in months.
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
), acc AS (
  SELECT account_id, CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month, referral_source
  FROM accounts WHERE signup_date IS NOT NULL
), sizes AS (
  SELECT cohort_month, referral_source, count(*) AS n FROM acc GROUP BY ALL
)
SELECT acc.cohort_month, acc.referral_source,
       CAST(date_diff('month', acc.cohort_month, mv.month) AS INTEGER) AS age_months,
       CAST(sum(mv.closing_mrr) AS BIGINT) AS mrr,
       CAST(count(*) FILTER (WHERE mv.closing_mrr > 0) AS BIGINT) AS paying_accounts,
       CAST(sizes.n AS BIGINT) AS cohort_accounts
FROM mv JOIN acc ON acc.account_id = mv.account_id
JOIN sizes ON sizes.cohort_month = acc.cohort_month
          AND sizes.referral_source IS NOT DISTINCT FROM acc.referral_source
GROUP BY acc.cohort_month, acc.referral_source, age_months, sizes.n
