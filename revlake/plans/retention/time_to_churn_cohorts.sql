-- Mean days from signup to first churn per signup-month cohort.
WITH fc AS (
  SELECT account_id, min(churn_date) AS d FROM churn_events
  WHERE is_reactivation = false AND churn_date IS NOT NULL GROUP BY account_id
)
SELECT CAST(date_trunc('month', a.signup_date) AS DATE) AS cohort_month,
       CAST(count(*) AS BIGINT) AS cohort_accounts, CAST(count(fc.d) AS BIGINT) AS churned_accounts,
       avg(date_diff('day', a.signup_date, fc.d)) AS mean_days_to_churn
FROM accounts a LEFT JOIN fc ON fc.account_id = a.account_id
WHERE a.signup_date IS NOT NULL
GROUP BY cohort_month
