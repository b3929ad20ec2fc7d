-- Downgrade and upgrade rates per billing frequency.
SELECT billing_frequency, CAST(count(*) AS BIGINT) AS subscriptions,
       CAST(count(*) FILTER (WHERE downgrade_flag) AS BIGINT) AS downgrades,
       CAST(count(*) FILTER (WHERE upgrade_flag) AS BIGINT) AS upgrades,
       CAST(count(*) FILTER (WHERE downgrade_flag) AS DOUBLE) / count(*) AS downgrade_rate,
       CAST(count(*) FILTER (WHERE upgrade_flag) AS DOUBLE) / count(*) AS upgrade_rate
FROM subscriptions GROUP BY billing_frequency
