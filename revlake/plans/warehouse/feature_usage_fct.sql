-- Usage totals per subscription and named feature, with subscription attributes.
SELECT md5(s.subscription_id || '-' || md5(u.feature_name)) AS subscription_feature_usage_pk,
       s.subscription_id, s.account_id, md5(u.feature_name) AS feature_fk, u.feature_name,
       s.plan_tier, s.is_trial, s.upgrade_flag, s.downgrade_flag, s.churn_flag,
       s.billing_frequency, s.auto_renew_flag,
       CAST(sum(u.usage_count) AS BIGINT) AS total_usage_count,
       CAST(sum(u.usage_duration_secs) AS BIGINT) AS total_usage_duration_secs,
       CAST(sum(u.error_count) AS BIGINT) AS total_error_count
FROM subscriptions s
JOIN feature_usage u ON u.subscription_id = s.subscription_id
WHERE u.feature_name IS NOT NULL
GROUP BY s.subscription_id, s.account_id, u.feature_name, s.plan_tier, s.is_trial,
         s.upgrade_flag, s.downgrade_flag, s.churn_flag, s.billing_frequency, s.auto_renew_flag
