-- Churn within 60 days of the first frustrated ticket day (else the last ticket day).
WITH days AS (
  SELECT account_id, submitted_at AS d FROM support_tickets
  WHERE submitted_at IS NOT NULL GROUP BY account_id, submitted_at
), run AS (
  SELECT days.account_id, days.d,
         avg(t.satisfaction_score) AS csat,
         count(*) FILTER (WHERE t.escalation_flag) AS esc
  FROM days JOIN support_tickets t ON t.account_id = days.account_id AND t.submitted_at <= days.d
  GROUP BY days.account_id, days.d
), per AS (
  SELECT account_id, min(d) FILTER (WHERE csat < 3.0 OR esc > 2) AS hit, max(d) AS last_day
  FROM run GROUP BY account_id
), ref AS (
  SELECT account_id, hit IS NOT NULL AS frustrated, coalesce(hit, last_day) AS r FROM per
)
SELECT frustrated, CAST(count(*) AS BIGINT) AS accounts,
       CAST(count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM churn_events c WHERE c.account_id = ref.account_id
            AND c.is_reactivation = false AND c.churn_date BETWEEN ref.r AND ref.r + 60)) AS BIGINT)
         AS churned_accounts,
       CAST(count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM churn_events c WHERE c.account_id = ref.account_id
            AND c.is_reactivation = false AND c.churn_date BETWEEN ref.r AND ref.r + 60)) AS DOUBLE)
         / count(*) AS churn_rate
FROM ref GROUP BY frustrated
