-- Account dimension: every raw account row, seats renamed.
SELECT account_id, account_name, industry, country, signup_date, referral_source,
       plan_tier, seats AS number_of_seats, is_trial, churn_flag
FROM accounts
