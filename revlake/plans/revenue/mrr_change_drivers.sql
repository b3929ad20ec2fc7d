-- Expansion and contraction per month, split into the change in seats at the old price
-- per seat and the change in price, as of 2025-12-31.
WITH grid AS (
  SELECT account_id, CAST(unnest(generate_series(m0, DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS month
  FROM (SELECT account_id, CAST(date_trunc('month', min(start_date)) AS DATE) AS m0
        FROM subscriptions WHERE start_date IS NOT NULL GROUP BY account_id)
), closing AS (
  SELECT g.account_id, g.month, coalesce(sum(s.mrr_amount), 0) AS mrr,
         coalesce(sum(s.seats) FILTER (s.mrr_amount > 0), 0) AS seats
  FROM grid g
  LEFT JOIN subscriptions s
    ON s.account_id = g.account_id AND s.start_date <= last_day(g.month)
   AND (s.end_date IS NULL OR s.end_date > last_day(g.month))
  GROUP BY ALL
), both_ends AS (
  SELECT *, lag(mrr) OVER w AS old_mrr, lag(seats) OVER w AS old_seats
  FROM closing WINDOW w AS (PARTITION BY account_id ORDER BY month)
), parts AS (
  SELECT month, CASE WHEN mrr > old_mrr THEN 'expansion' ELSE 'contraction' END AS movement, mrr - old_mrr AS change,
         CASE WHEN old_seats = 0 THEN 0 ELSE (seats - old_seats) * CAST(old_mrr AS DOUBLE) / old_seats END AS seat_part
  FROM both_ends WHERE mrr <> 0 AND old_mrr <> 0 AND mrr <> old_mrr
)
SELECT month, movement, count(*) AS accounts, CAST(sum(change) AS BIGINT) AS mrr_change,
       sum(seat_part) AS seat_mrr, sum(change) - sum(seat_part) AS plan_mrr
FROM parts GROUP BY ALL
