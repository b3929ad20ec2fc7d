-- Pearson correlation over accounts of beta-usage share with CSAT and upgrade rate.
WITH b AS (
  SELECT s.account_id,
         CAST(count(*) FILTER (WHERE u.is_beta_feature) AS DOUBLE)
           / nullif(count(u.is_beta_feature), 0) AS bs
  FROM feature_usage u JOIN subscriptions s ON s.subscription_id = u.subscription_id
  GROUP BY s.account_id
), c AS (
  SELECT account_id, avg(satisfaction_score) AS cs FROM support_tickets GROUP BY account_id
), up AS (
  SELECT account_id, CAST(count(*) FILTER (WHERE upgrade_flag) AS DOUBLE) / count(*) AS ur
  FROM subscriptions GROUP BY account_id
), x AS (
  SELECT count(*) AS n, covar_pop(bs, cs) / nullif(stddev_pop(bs) * stddev_pop(cs), 0) AS r
  FROM b JOIN c ON c.account_id = b.account_id WHERE bs IS NOT NULL AND cs IS NOT NULL
), y AS (
  SELECT count(*) AS n, covar_pop(bs, ur) / nullif(stddev_pop(bs) * stddev_pop(ur), 0) AS r
  FROM b JOIN up ON up.account_id = b.account_id WHERE bs IS NOT NULL AND ur IS NOT NULL
)
SELECT CAST(x.n AS BIGINT) AS n_csat, x.r AS corr_beta_csat, CAST(y.n AS BIGINT) AS n_upgrade,
       y.r AS corr_beta_upgrade
FROM x, y
