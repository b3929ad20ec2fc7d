-- MRR gained in the 90 days after an account first uses a feature, as of 2025-12-31.
WITH adopted AS (
  SELECT s.account_id, u.feature_name, min(u.usage_date) AS d
  FROM feature_usage u JOIN subscriptions s USING (subscription_id)
  WHERE u.feature_name IS NOT NULL AND u.usage_date IS NOT NULL
  GROUP BY ALL
), mrr AS (
  SELECT a.account_id, a.feature_name, a.d,
         coalesce(sum(s.mrr_amount) FILTER (s.start_date <= a.d
           AND (s.end_date IS NULL OR s.end_date > a.d)), 0) AS before,
         coalesce(sum(s.mrr_amount) FILTER (s.start_date <= a.d + 90
           AND (s.end_date IS NULL OR s.end_date > a.d + 90)), 0) AS after
  FROM adopted a JOIN subscriptions s USING (account_id)
  GROUP BY ALL
), seen AS (
  SELECT *, d + 90 <= DATE '2025-12-31' AS observed,
         d + 90 <= DATE '2025-12-31' AND before > 0 AND after > before AS expanded
  FROM mrr
)
SELECT feature_name, count(*) AS adopters, count(*) FILTER (observed) AS observed_adopters,
       CAST(coalesce(sum(before) FILTER (observed), 0) AS BIGINT) AS opening_mrr,
       count(*) FILTER (expanded) AS expanded_accounts,
       CAST(coalesce(sum(after - before) FILTER (expanded), 0) AS BIGINT) AS expansion_mrr,
       coalesce(sum(after - before) FILTER (expanded), 0) / nullif(sum(before) FILTER (observed), 0) AS expansion_rate
FROM seen GROUP BY feature_name
