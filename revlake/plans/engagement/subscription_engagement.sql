-- Active days and idle time of each paying subscription, as of 2025-12-31.
SELECT s.subscription_id, s.account_id, s.plan_tier, s.mrr_amount,
       count(DISTINCT u.usage_date) FILTER (u.usage_date > DATE '2025-12-24') AS active_days_7d,
       count(DISTINCT u.usage_date) FILTER (u.usage_date > DATE '2025-12-03') AS active_days_28d,
       count(DISTINCT u.usage_date) FILTER (u.usage_date > DATE '2025-11-05'
                                            AND u.usage_date <= DATE '2025-12-03') AS previous_active_days_28d,
       max(u.usage_date) AS last_used,
       date_diff('day', coalesce(max(u.usage_date), s.start_date), DATE '2025-12-31') AS idle_days
FROM subscriptions s
LEFT JOIN feature_usage u ON u.subscription_id = s.subscription_id AND u.usage_date <= DATE '2025-12-31'
WHERE s.end_date IS NULL AND s.churn_flag = FALSE AND s.mrr_amount > 0
GROUP BY s.subscription_id, s.account_id, s.plan_tier, s.mrr_amount, s.start_date
