-- Each account with each of its subscriptions, keyed by (account_id, subscription_id).
SELECT md5(coalesce(CAST(a.account_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
           coalesce(CAST(s.subscription_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))
         AS account_subscription_pk,
       a.account_id, s.subscription_id, a.account_name, a.industry, a.country,
       a.signup_date AS account_signup_date, a.referral_source, s.plan_tier,
       s.seats AS number_of_seats, s.is_trial, s.churn_flag, s.start_date AS subscription_start_date,
       s.end_date AS subscription_end_date, s.mrr_amount, s.arr_amount, s.upgrade_flag,
       s.downgrade_flag, s.billing_frequency, s.auto_renew_flag
FROM accounts a LEFT JOIN subscriptions s ON a.account_id = s.account_id
