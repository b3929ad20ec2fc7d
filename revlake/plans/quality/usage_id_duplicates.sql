-- usage_id values on two or more usage rows, most frequent first.
SELECT usage_id, CAST(count(*) AS BIGINT) AS n,
       CAST(count(DISTINCT subscription_id) AS BIGINT) AS n_subscriptions
FROM feature_usage WHERE usage_id IS NOT NULL
GROUP BY usage_id HAVING count(*) > 1
ORDER BY n DESC, usage_id
