-- Accounts converting to a paid subscription on or after their first trial.
WITH ft AS (
  SELECT account_id, min(start_date) AS ft FROM subscriptions
  WHERE is_trial = true AND start_date IS NOT NULL GROUP BY account_id
), conv AS (
  SELECT DISTINCT ft.account_id FROM ft
  JOIN subscriptions s ON s.account_id = ft.account_id AND s.is_trial = false
                      AND s.start_date >= ft.ft
)
SELECT a.referral_source, CAST(count(ft.account_id) AS BIGINT) AS trial_accounts,
       CAST(count(conv.account_id) AS BIGINT) AS converted_accounts,
       CAST(count(conv.account_id) AS DOUBLE) / count(ft.account_id) AS conversion_rate
FROM accounts a LEFT JOIN ft ON ft.account_id = a.account_id
LEFT JOIN conv ON conv.account_id = a.account_id
GROUP BY a.referral_source HAVING count(ft.account_id) > 0
