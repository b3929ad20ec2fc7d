-- Tickets answered and resolved within their priority's targets, per Monday week.
WITH targets(name, minutes, hours) AS (
  VALUES ('urgent', 30, 24), ('high', 60, 48), ('medium', 120, 72), ('low', 240, 120)
), t AS (
  SELECT CAST(date_trunc('week', submitted_at) AS DATE) AS week_start, priority, name,
         coalesce(first_response_time_minutes <= minutes, FALSE) AS a,
         coalesce(resolution_time_hours <= hours, FALSE) AS r
  FROM support_tickets LEFT JOIN targets ON name = priority
)
SELECT week_start, priority, count(*) AS tickets,
       CASE WHEN name IS NOT NULL THEN count(*) FILTER (a) END AS answered_in_time,
       CASE WHEN name IS NOT NULL THEN count(*) FILTER (r) END AS resolved_in_time,
       CASE WHEN name IS NOT NULL THEN count(*) FILTER (a AND r) END AS both_in_time,
       CASE WHEN name IS NOT NULL THEN count(*) FILTER (a) / count(*) END AS answered_share,
       CASE WHEN name IS NOT NULL THEN count(*) FILTER (r) / count(*) END AS resolved_share,
       CASE WHEN name IS NOT NULL THEN count(*) FILTER (a AND r) / count(*) END AS both_share
FROM t GROUP BY week_start, priority, name
