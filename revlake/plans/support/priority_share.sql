-- High-priority share per industry and tier against the overall share.
WITH t AS (
  SELECT a.industry, a.plan_tier, st.priority IN ('high', 'urgent') AS hi
  FROM support_tickets st JOIN accounts a ON a.account_id = st.account_id
), o AS (
  SELECT CAST(count(*) FILTER (WHERE hi) AS DOUBLE) / count(*) AS s FROM t
)
SELECT industry, plan_tier, CAST(count(*) AS BIGINT) AS tickets,
       CAST(count(*) FILTER (WHERE hi) AS BIGINT) AS high_tickets,
       CAST(count(*) FILTER (WHERE hi) AS DOUBLE) / count(*) AS high_share,
       (CAST(count(*) FILTER (WHERE hi) AS DOUBLE) / count(*)) / nullif(any_value(o.s), 0) AS ratio
FROM t, o GROUP BY industry, plan_tier
