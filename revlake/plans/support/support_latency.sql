-- Mean, median and 90th percentile of response and resolution time by seat band and tier.
SELECT CASE WHEN a.seats IS NULL THEN NULL WHEN a.seats < 10 THEN '1-9' WHEN a.seats < 50 THEN '10-49'
            WHEN a.seats < 250 THEN '50-249' ELSE '250+' END AS seat_band,
       a.plan_tier, CAST(count(*) AS BIGINT) AS tickets,
       avg(t.first_response_time_minutes) AS response_mean,
       quantile_cont(CAST(t.first_response_time_minutes AS DOUBLE), 0.5) AS response_median,
       quantile_cont(CAST(t.first_response_time_minutes AS DOUBLE), 0.9) AS response_p90,
       avg(t.resolution_time_hours) AS resolution_mean,
       quantile_cont(t.resolution_time_hours, 0.5) AS resolution_median,
       quantile_cont(t.resolution_time_hours, 0.9) AS resolution_p90
FROM support_tickets t JOIN accounts a ON a.account_id = t.account_id
GROUP BY seat_band, a.plan_tier
