-- Each account with each of its subscriptions; months, lifetime value and
-- days to churn at the run date 2025-12-31.
SELECT a.account_id, s.subscription_id, a.account_name, a.industry, a.country,
       a.signup_date AS account_signup_date, a.referral_source, s.plan_tier,
       s.seats AS number_of_seats, s.is_trial, s.churn_flag,
       s.start_date AS subscription_start_date, s.end_date AS subscription_end_date,
       CAST(date_diff('month', s.start_date, coalesce(s.end_date, DATE '2025-12-31')) AS BIGINT)
         AS total_months_subscribed,
       s.mrr_amount, s.arr_amount, s.upgrade_flag, s.downgrade_flag, s.billing_frequency,
       s.auto_renew_flag,
       CAST(s.mrr_amount * date_diff('month', s.start_date,
                                     coalesce(s.end_date, DATE '2025-12-31')) AS BIGINT)
         AS lifetime_value,
       CASE WHEN s.end_date IS NOT NULL
            THEN CAST(date_diff('day', s.start_date, s.end_date) AS BIGINT) END
         AS time_to_churn_days
FROM accounts a
LEFT JOIN subscriptions s ON a.account_id = s.account_id
