-- Billing-reason share of churn events by the auto-renew flag of the latest
-- subscription of the account started on or before the churn date.
WITH ev AS (
  SELECT * FROM churn_events WHERE is_reactivation = false
), j AS (
  SELECT ev.churn_event_id, ev.reason_code, s.auto_renew_flag,
         row_number() OVER (PARTITION BY ev.churn_event_id
                            ORDER BY s.start_date DESC NULLS LAST, s.subscription_id DESC NULLS LAST) AS rn
  FROM ev LEFT JOIN subscriptions s
    ON s.account_id = ev.account_id AND s.start_date <= ev.churn_date
)
SELECT auto_renew_flag, CAST(count(*) AS BIGINT) AS churn_events,
       CAST(count(*) FILTER (WHERE reason_code IN ('budget', 'pricing')) AS BIGINT) AS billing_events,
       CAST(count(*) FILTER (WHERE reason_code IN ('budget', 'pricing')) AS DOUBLE) / count(*)
         AS billing_share
FROM j WHERE rn = 1 GROUP BY auto_renew_flag
