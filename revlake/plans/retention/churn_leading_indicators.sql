-- Share of churn events with a preceding upgrade or downgrade against the base rate.
WITH ev AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE preceding_upgrade_flag) AS fu,
         count(*) FILTER (WHERE preceding_downgrade_flag) AS fd
  FROM churn_events WHERE is_reactivation = false
), sb AS (
  SELECT CAST(count(*) FILTER (WHERE upgrade_flag) AS DOUBLE) / count(*) AS ru,
         CAST(count(*) FILTER (WHERE downgrade_flag) AS DOUBLE) / count(*) AS rd
  FROM subscriptions
)
SELECT 'upgrade' AS indicator, CAST(n AS BIGINT) AS churn_events, CAST(fu AS BIGINT) AS flagged_events,
       CAST(fu AS DOUBLE) / nullif(n, 0) AS event_share, ru AS subscription_rate,
       (CAST(fu AS DOUBLE) / nullif(n, 0)) / nullif(ru, 0) AS lift
FROM ev, sb
UNION ALL
SELECT 'downgrade', CAST(n AS BIGINT), CAST(fd AS BIGINT), CAST(fd AS DOUBLE) / nullif(n, 0), rd,
       (CAST(fd AS DOUBLE) / nullif(n, 0)) / nullif(rd, 0)
FROM ev, sb
