-- Least-squares trend of zero-filled weekly ticket counts per priority, eight weeks ahead.
WITH p AS (
  SELECT unnest(['low', 'medium', 'high', 'urgent']) AS priority
), w0 AS (
  SELECT CAST(date_trunc('week', min(submitted_at)) AS DATE) AS w0 FROM support_tickets
), idx AS (
  SELECT CAST(ws AS DATE) AS ws,
         CAST(date_diff('day', (SELECT w0 FROM w0), CAST(ws AS DATE)) / 7 AS BIGINT) AS i
  FROM (SELECT unnest(generate_series((SELECT w0 FROM w0),
                                      CAST(date_trunc('week', DATE '2025-12-31') AS DATE),
                                      INTERVAL 7 DAY)) AS ws)
), c AS (
  SELECT priority, CAST(date_trunc('week', submitted_at) AS DATE) AS ws, count(*) AS n
  FROM support_tickets WHERE submitted_at IS NOT NULL GROUP BY ALL
), y AS (
  SELECT p.priority, idx.i, coalesce(c.n, 0) AS n
  FROM p CROSS JOIN idx LEFT JOIN c ON c.priority = p.priority AND c.ws = idx.ws
), fit AS (
  SELECT priority, regr_slope(n, i) AS b, regr_intercept(n, i) AS a, count(*) AS nn
  FROM y GROUP BY priority
), fut AS (
  SELECT priority, a, b, unnest(generate_series(nn, nn + 7)) AS i FROM fit
)
SELECT priority, CAST((SELECT w0 FROM w0) + CAST(i * 7 AS INTEGER) AS DATE) AS week_start,
       a + b * i AS forecast
FROM fut
