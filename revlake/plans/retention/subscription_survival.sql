-- Kaplan-Meier survival per plan tier; running subscriptions censored at 2025-12-31.
WITH s AS (
  SELECT plan_tier,
         CASE WHEN end_date IS NOT NULL AND end_date <= DATE '2025-12-31'
              THEN date_diff('day', start_date, end_date)
              ELSE date_diff('day', start_date, DATE '2025-12-31') END AS dur,
         end_date IS NOT NULL AND end_date <= DATE '2025-12-31' AS ended
  FROM subscriptions
  WHERE start_date IS NOT NULL AND start_date <= DATE '2025-12-31'
    AND NOT coalesce(end_date < start_date, false)
), t AS (
  SELECT DISTINCT plan_tier, dur FROM s WHERE ended
), k AS (
  SELECT t.plan_tier, t.dur,
         (SELECT count(*) FROM s WHERE s.plan_tier IS NOT DISTINCT FROM t.plan_tier
                                   AND s.dur >= t.dur) AS at_risk,
         (SELECT count(*) FROM s WHERE s.plan_tier IS NOT DISTINCT FROM t.plan_tier
                                   AND s.dur = t.dur AND s.ended) AS ended
  FROM t
)
SELECT plan_tier, CAST(dur AS INTEGER) AS duration_days, CAST(at_risk AS BIGINT) AS at_risk,
       CAST(ended AS BIGINT) AS ended,
       product(1 - ended / at_risk) OVER (PARTITION BY plan_tier ORDER BY dur) AS survival
FROM k
