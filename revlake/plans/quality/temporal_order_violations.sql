-- Rows breaking signup <= subscription start <= end and signup <= churn date.
SELECT 'start_before_signup' AS rule,
       CAST(count(*) FILTER (WHERE s.start_date IS NOT NULL AND a.signup_date IS NOT NULL) AS BIGINT) AS checked,
       CAST(count(*) FILTER (WHERE s.start_date < a.signup_date) AS BIGINT) AS violations
FROM subscriptions s JOIN accounts a ON s.account_id = a.account_id
UNION ALL
SELECT 'end_before_start',
       CAST(count(*) FILTER (WHERE start_date IS NOT NULL AND end_date IS NOT NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE end_date < start_date) AS BIGINT)
FROM subscriptions
UNION ALL
SELECT 'churn_before_signup',
       CAST(count(*) FILTER (WHERE c.churn_date IS NOT NULL AND a.signup_date IS NOT NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE c.churn_date < a.signup_date) AS BIGINT)
FROM churn_events c JOIN accounts a ON c.account_id = a.account_id
