-- Mean resolution time, first response and CSAT over tickets, per plan tier.
SELECT a.plan_tier, CAST(count(*) AS BIGINT) AS tickets, avg(t.resolution_time_hours) AS mttr_hours,
       avg(t.first_response_time_minutes) AS mean_first_response_minutes,
       avg(t.satisfaction_score) AS csat
FROM support_tickets t JOIN accounts a ON a.account_id = t.account_id
GROUP BY a.plan_tier
