-- Feature-days more than three population standard deviations above the mean of
-- the 28 preceding days (days without usage count as zero).
WITH d AS (
  SELECT feature_name, usage_date, sum(coalesce(usage_count, 0)) AS t
  FROM feature_usage WHERE feature_name IS NOT NULL AND usage_date IS NOT NULL
  GROUP BY feature_name, usage_date
), f AS (
  SELECT feature_name, min(usage_date) AS first_day FROM d GROUP BY feature_name
), m AS (
  SELECT a.feature_name, a.usage_date, a.t, coalesce(sum(b.t), 0) / 28.0 AS mean,
         count(b.t) AS k
  FROM d a LEFT JOIN d b ON b.feature_name = a.feature_name
   AND b.usage_date BETWEEN a.usage_date - 28 AND a.usage_date - 1
  GROUP BY a.feature_name, a.usage_date, a.t
), v AS (
  SELECT m.feature_name, m.usage_date, m.t, m.mean,
         sqrt((coalesce(sum((b.t - m.mean) * (b.t - m.mean)), 0) + (28 - m.k) * m.mean * m.mean) / 28.0) AS sd
  FROM m LEFT JOIN d b ON b.feature_name = m.feature_name
   AND b.usage_date BETWEEN m.usage_date - 28 AND m.usage_date - 1
  GROUP BY m.feature_name, m.usage_date, m.t, m.mean, m.k
)
SELECT v.feature_name, v.usage_date, CAST(v.t AS BIGINT) AS total_uses, v.mean AS trailing_mean,
       v.sd AS trailing_sd
FROM v JOIN f ON f.feature_name = v.feature_name
WHERE f.first_day <= v.usage_date - 28 AND v.t > v.mean + 3 * v.sd
