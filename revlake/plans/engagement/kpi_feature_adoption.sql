-- Share of all accounts that have used each feature.
SELECT u.feature_name, CAST(count(DISTINCT a.account_id) AS BIGINT) AS adopting_accounts,
       (SELECT count(*) FROM accounts) AS total_accounts,
       CAST(count(DISTINCT a.account_id) AS DOUBLE) / (SELECT count(*) FROM accounts) AS adoption_rate
FROM feature_usage u JOIN subscriptions s ON s.subscription_id = u.subscription_id
JOIN accounts a ON a.account_id = s.account_id
WHERE u.feature_name IS NOT NULL
GROUP BY u.feature_name
