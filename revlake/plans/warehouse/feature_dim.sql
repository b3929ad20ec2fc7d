-- Distinct feature names (NULL included) with their hashed key.
SELECT md5(coalesce(feature_name, '_dbt_utils_surrogate_key_null_')) AS feature_pk, feature_name
FROM (SELECT DISTINCT feature_name FROM feature_usage)
