-- Daily usage per feature from rows loaded before midnight at the start of
-- day usage_date + 4 (lateness of 3 days), with the late rows counted.
WITH r AS (
  SELECT *, ingested_at < CAST(usage_date + 4 AS TIMESTAMP) AS on_time
  FROM feature_usage WHERE usage_date IS NOT NULL
)
SELECT usage_date, feature_name, CAST(count(*) FILTER (WHERE on_time) AS BIGINT) AS usage_rows,
       CAST(sum(usage_count) FILTER (WHERE on_time) AS BIGINT) AS uses,
       CAST(sum(usage_duration_secs) FILTER (WHERE on_time) AS BIGINT) AS duration_secs,
       CAST(sum(error_count) FILTER (WHERE on_time) AS BIGINT) AS errors,
       CAST(count(*) FILTER (WHERE NOT on_time) AS BIGINT) AS late_rows
FROM r GROUP BY usage_date, feature_name
HAVING count(*) FILTER (WHERE on_time) > 0
