-- Uses of each feature per subscription plan tier and its share of the tier's uses.
WITH g AS (
  SELECT s.plan_tier, u.feature_name, coalesce(sum(u.usage_count), 0) AS uses,
         count(DISTINCT u.subscription_id) AS subs
  FROM feature_usage u JOIN subscriptions s ON s.subscription_id = u.subscription_id
  GROUP BY s.plan_tier, u.feature_name
)
SELECT plan_tier, feature_name, CAST(uses AS BIGINT) AS uses,
       CAST(uses AS DOUBLE) / nullif(sum(uses) OVER (PARTITION BY plan_tier), 0) AS tier_share,
       CAST(subs AS BIGINT) AS subscriptions
FROM g
