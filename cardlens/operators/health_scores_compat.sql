-- health_scores_compat
WITH ev AS (SELECT auth_id, count(*) AS e FROM fraud_events WHERE auth_id IS NOT NULL GROUP BY auth_id),
r AS (
  SELECT a.merchant_id, greatest(coalesce(ev.e, 0), 1) AS w, coalesce(ev.e, 0) AS e, lower(a.auth_status) = 'approved' AS ok
  FROM authorization_transactions a LEFT JOIN ev ON ev.auth_id = a.auth_id
),
c AS (
  SELECT m.merchant_id,
         coalesce(sum(r.w), 0) AS n,
         coalesce(sum(CASE WHEN r.ok THEN r.w ELSE 0 END), 0) AS ap,
         coalesce(sum(r.e), 0) AS fl
  FROM merchants m LEFT JOIN r ON r.merchant_id = m.merchant_id
  GROUP BY m.merchant_id
)
SELECT merchant_id,
  CASE WHEN (n) > 0 THEN CAST(CAST((2 * (5500 * (n) + 3000 * (ap) - 2000 * (fl)) + (n)) // (2 * (n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) ELSE CAST(55 AS DECIMAL(10,2)) END AS health_score,
  CASE WHEN (n) > 0 THEN CAST(CAST((20000 * (ap) + (n)) // (2 * (n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) ELSE CAST(0 AS DECIMAL(10,2)) END AS approval_rate,
  CASE WHEN (n) > 0 THEN CAST(CAST((20000 * (fl) + (n)) // (2 * (n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) ELSE CAST(0 AS DECIMAL(10,2)) END AS fraud_rate,
  CASE WHEN (n) > 0 AND (5500 * (n) + 3000 * (ap) - 2000 * (fl)) >= 8000 * (n) THEN 'Good' WHEN (n) > 0 AND (5500 * (n) + 3000 * (ap) - 2000 * (fl)) >= 6000 * (n) THEN 'Fair' ELSE 'Poor' END AS status
FROM c
