-- NULL count and share of every column of the five raw tables.
WITH p AS (
  SELECT 'accounts' AS table_name, column_name, n AS row_count, null_count FROM (
    UNPIVOT (SELECT count(*) AS n, count(*) FILTER (WHERE account_id IS NULL) AS account_id, count(*) FILTER (WHERE account_name IS NULL) AS account_name, count(*) FILTER (WHERE industry IS NULL) AS industry, count(*) FILTER (WHERE country IS NULL) AS country, count(*) FILTER (WHERE signup_date IS NULL) AS signup_date, count(*) FILTER (WHERE referral_source IS NULL) AS referral_source, count(*) FILTER (WHERE plan_tier IS NULL) AS plan_tier, count(*) FILTER (WHERE seats IS NULL) AS seats, count(*) FILTER (WHERE is_trial IS NULL) AS is_trial, count(*) FILTER (WHERE churn_flag IS NULL) AS churn_flag
             FROM accounts)
    ON account_id, account_name, industry, country, signup_date, referral_source, plan_tier, seats, is_trial, churn_flag INTO NAME column_name VALUE null_count)
  UNION ALL
  SELECT 'subscriptions' AS table_name, column_name, n AS row_count, null_count FROM (
    UNPIVOT (SELECT count(*) AS n, count(*) FILTER (WHERE subscription_id IS NULL) AS subscription_id, count(*) FILTER (WHERE account_id IS NULL) AS account_id, count(*) FILTER (WHERE start_date IS NULL) AS start_date, count(*) FILTER (WHERE end_date IS NULL) AS end_date, count(*) FILTER (WHERE plan_tier IS NULL) AS plan_tier, count(*) FILTER (WHERE seats IS NULL) AS seats, count(*) FILTER (WHERE mrr_amount IS NULL) AS mrr_amount, count(*) FILTER (WHERE arr_amount IS NULL) AS arr_amount, count(*) FILTER (WHERE is_trial IS NULL) AS is_trial, count(*) FILTER (WHERE upgrade_flag IS NULL) AS upgrade_flag, count(*) FILTER (WHERE downgrade_flag IS NULL) AS downgrade_flag, count(*) FILTER (WHERE churn_flag IS NULL) AS churn_flag, count(*) FILTER (WHERE billing_frequency IS NULL) AS billing_frequency, count(*) FILTER (WHERE auto_renew_flag IS NULL) AS auto_renew_flag
             FROM subscriptions)
    ON subscription_id, account_id, start_date, end_date, plan_tier, seats, mrr_amount, arr_amount, is_trial, upgrade_flag, downgrade_flag, churn_flag, billing_frequency, auto_renew_flag INTO NAME column_name VALUE null_count)
  UNION ALL
  SELECT 'feature_usage' AS table_name, column_name, n AS row_count, null_count FROM (
    UNPIVOT (SELECT count(*) AS n, count(*) FILTER (WHERE usage_id IS NULL) AS usage_id, count(*) FILTER (WHERE subscription_id IS NULL) AS subscription_id, count(*) FILTER (WHERE usage_date IS NULL) AS usage_date, count(*) FILTER (WHERE feature_name IS NULL) AS feature_name, count(*) FILTER (WHERE usage_count IS NULL) AS usage_count, count(*) FILTER (WHERE usage_duration_secs IS NULL) AS usage_duration_secs, count(*) FILTER (WHERE error_count IS NULL) AS error_count, count(*) FILTER (WHERE is_beta_feature IS NULL) AS is_beta_feature, count(*) FILTER (WHERE ingested_at IS NULL) AS ingested_at
             FROM feature_usage)
    ON usage_id, subscription_id, usage_date, feature_name, usage_count, usage_duration_secs, error_count, is_beta_feature, ingested_at INTO NAME column_name VALUE null_count)
  UNION ALL
  SELECT 'support_tickets' AS table_name, column_name, n AS row_count, null_count FROM (
    UNPIVOT (SELECT count(*) AS n, count(*) FILTER (WHERE ticket_id IS NULL) AS ticket_id, count(*) FILTER (WHERE account_id IS NULL) AS account_id, count(*) FILTER (WHERE submitted_at IS NULL) AS submitted_at, count(*) FILTER (WHERE closed_at IS NULL) AS closed_at, count(*) FILTER (WHERE resolution_time_hours IS NULL) AS resolution_time_hours, count(*) FILTER (WHERE priority IS NULL) AS priority, count(*) FILTER (WHERE first_response_time_minutes IS NULL) AS first_response_time_minutes, count(*) FILTER (WHERE satisfaction_score IS NULL) AS satisfaction_score, count(*) FILTER (WHERE escalation_flag IS NULL) AS escalation_flag
             FROM support_tickets)
    ON ticket_id, account_id, submitted_at, closed_at, resolution_time_hours, priority, first_response_time_minutes, satisfaction_score, escalation_flag INTO NAME column_name VALUE null_count)
  UNION ALL
  SELECT 'churn_events' AS table_name, column_name, n AS row_count, null_count FROM (
    UNPIVOT (SELECT count(*) AS n, count(*) FILTER (WHERE churn_event_id IS NULL) AS churn_event_id, count(*) FILTER (WHERE account_id IS NULL) AS account_id, count(*) FILTER (WHERE churn_date IS NULL) AS churn_date, count(*) FILTER (WHERE reason_code IS NULL) AS reason_code, count(*) FILTER (WHERE refund_amount_usd IS NULL) AS refund_amount_usd, count(*) FILTER (WHERE preceding_upgrade_flag IS NULL) AS preceding_upgrade_flag, count(*) FILTER (WHERE preceding_downgrade_flag IS NULL) AS preceding_downgrade_flag, count(*) FILTER (WHERE is_reactivation IS NULL) AS is_reactivation, count(*) FILTER (WHERE feedback_text IS NULL) AS feedback_text
             FROM churn_events)
    ON churn_event_id, account_id, churn_date, reason_code, refund_amount_usd, preceding_upgrade_flag, preceding_downgrade_flag, is_reactivation, feedback_text INTO NAME column_name VALUE null_count)
)
SELECT table_name, column_name, CAST(row_count AS BIGINT) AS row_count,
       CAST(null_count AS BIGINT) AS null_count,
       CAST(null_count AS DOUBLE) / nullif(row_count, 0) AS null_share
FROM p
