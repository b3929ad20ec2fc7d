-- Tickets opened, closed and open at each day's end per priority, up to 2025-12-31.
WITH t AS (
  SELECT priority, submitted_at, CAST(closed_at AS DATE) AS cd
  FROM support_tickets WHERE submitted_at IS NOT NULL
), days AS (
  SELECT CAST(unnest(generate_series((SELECT min(submitted_at) FROM t), DATE '2025-12-31',
                                     INTERVAL 1 DAY)) AS DATE) AS d
), g AS (
  SELECT days.d, pr.priority FROM days CROSS JOIN (SELECT DISTINCT priority FROM t) pr
), op AS (
  SELECT priority, submitted_at AS d, count(*) AS n FROM t GROUP BY ALL
), cl AS (
  SELECT priority, cd AS d, count(*) AS n FROM t WHERE cd IS NOT NULL GROUP BY ALL
), oe AS (
  SELECT g.d, g.priority, count(t.submitted_at) AS n
  FROM g JOIN t ON t.priority IS NOT DISTINCT FROM g.priority AND t.submitted_at <= g.d
              AND (t.cd IS NULL OR t.cd > g.d)
  GROUP BY g.d, g.priority
), x AS (
  SELECT g.d AS day, g.priority, CAST(coalesce(op.n, 0) AS BIGINT) AS opened,
         CAST(coalesce(cl.n, 0) AS BIGINT) AS closed, CAST(coalesce(oe.n, 0) AS BIGINT) AS open_at_end
  FROM g
  LEFT JOIN op ON op.d = g.d AND op.priority IS NOT DISTINCT FROM g.priority
  LEFT JOIN cl ON cl.d = g.d AND cl.priority IS NOT DISTINCT FROM g.priority
  LEFT JOIN oe ON oe.d = g.d AND oe.priority IS NOT DISTINCT FROM g.priority
)
SELECT * FROM x WHERE opened <> 0 OR closed <> 0 OR open_at_end <> 0
