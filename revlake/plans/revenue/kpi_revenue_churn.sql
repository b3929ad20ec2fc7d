-- Monthly revenue churn: MRR of subscriptions active at the previous month-end
-- and no longer active now, plus downgrade deltas, over the opening MRR.
WITH months AS (
  SELECT CAST(unnest(generate_series(
           CAST(date_trunc('month', (SELECT min(start_date) FROM subscriptions)) AS DATE),
           DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS month
), md AS (
  SELECT month, CAST(month - INTERVAL 1 DAY AS DATE) AS o, least(last_day(month), DATE '2025-12-31') AS c
  FROM months
), act AS (
  SELECT md.month, coalesce(s.mrr_amount, 0) AS v, (s.end_date IS NULL OR s.end_date > md.c) AS still
  FROM md JOIN subscriptions s ON s.start_date <= md.o AND (s.end_date IS NULL OR s.end_date > md.o)
), op AS (
  SELECT month, sum(v) AS opening, coalesce(sum(v) FILTER (WHERE NOT still), 0) AS churned
  FROM act GROUP BY month
), prev AS (
  SELECT start_date, downgrade_flag, coalesce(mrr_amount, 0) AS v,
         coalesce(lag(coalesce(mrr_amount, 0)) OVER (PARTITION BY account_id
                  ORDER BY start_date, subscription_id), 0) AS p
  FROM subscriptions WHERE start_date IS NOT NULL
), dg AS (
  SELECT md.month, sum(greatest(p - v, 0)) AS dm
  FROM prev JOIN md ON prev.start_date > md.o AND prev.start_date <= md.c
  WHERE prev.downgrade_flag GROUP BY md.month
)
SELECT md.month, CAST(coalesce(op.opening, 0) AS BIGINT) AS opening_mrr,
       CAST(coalesce(op.churned, 0) AS BIGINT) AS churned_mrr,
       CAST(coalesce(dg.dm, 0) AS BIGINT) AS downgrade_mrr,
       CAST(coalesce(op.churned, 0) + coalesce(dg.dm, 0) AS DOUBLE)
         / nullif(coalesce(op.opening, 0), 0) AS revenue_churn
FROM md LEFT JOIN op ON op.month = md.month LEFT JOIN dg ON dg.month = md.month
