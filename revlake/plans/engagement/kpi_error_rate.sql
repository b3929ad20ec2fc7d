-- Errors over uses per feature, as a ratio of sums.
SELECT feature_name, CAST(sum(error_count) AS BIGINT) AS errors,
       CAST(sum(usage_count) AS BIGINT) AS uses,
       CAST(sum(error_count) AS DOUBLE) / nullif(sum(usage_count), 0) AS error_rate
FROM feature_usage GROUP BY feature_name
