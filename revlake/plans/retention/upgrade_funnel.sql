-- Accounts that subscribed, then paid, then upgraded, then reached Enterprise.
WITH p AS (
  SELECT account_id, bool_or(is_trial = false AND mrr_amount > 0) AS paid,
         bool_or(upgrade_flag) AS up, bool_or(plan_tier = 'Enterprise') AS ent
  FROM subscriptions GROUP BY account_id
)
SELECT a.industry, CAST(count(*) AS BIGINT) AS accounts,
       CAST(count(p.account_id) AS BIGINT) AS subscribed,
       CAST(count(*) FILTER (WHERE p.paid) AS BIGINT) AS paid,
       CAST(count(*) FILTER (WHERE p.paid AND p.up) AS BIGINT) AS upgraded,
       CAST(count(*) FILTER (WHERE p.paid AND p.up AND p.ent) AS BIGINT) AS enterprise
FROM accounts a LEFT JOIN p ON p.account_id = a.account_id
GROUP BY a.industry
