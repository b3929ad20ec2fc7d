-- Current ARR beside twelve times MRR over open, unchurned subscriptions.
SELECT CAST(coalesce(sum(arr_amount), 0) AS BIGINT) AS arr,
       CAST(coalesce(sum(mrr_amount), 0) * 12 AS BIGINT) AS mrr_times_12,
       CAST(count(*) FILTER (WHERE arr_amount <> 12 * mrr_amount) AS BIGINT) AS mismatched
FROM subscriptions WHERE end_date IS NULL AND churn_flag = false
