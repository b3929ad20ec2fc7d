-- First day on which an account's running CSAT falls below 3 or its running
-- escalations exceed 2, with both running values on that day.
WITH days AS (
  SELECT account_id, submitted_at AS d FROM support_tickets
  WHERE submitted_at IS NOT NULL GROUP BY account_id, submitted_at
), run AS (
  SELECT days.account_id, days.d, avg(t.satisfaction_score) AS csat,
         count(*) FILTER (WHERE t.escalation_flag) AS esc
  FROM days JOIN support_tickets t ON t.account_id = days.account_id AND t.submitted_at <= days.d
  GROUP BY days.account_id, days.d
), f AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY d) AS rn
  FROM run WHERE csat < 3.0 OR esc > 2
)
SELECT account_id, d AS alert_day, csat AS running_csat, CAST(esc AS BIGINT) AS running_escalations
FROM f WHERE rn = 1
