-- platform_health
WITH ua AS (SELECT DISTINCT * FROM authorization_transactions),
flag AS (SELECT DISTINCT auth_id FROM fraud_events WHERE auth_id IS NOT NULL),
a AS (
  SELECT count(*) AS n, CAST(sum(amount) AS DECIMAL(28,2)) AS vol,
         count(*) FILTER (WHERE lower(auth_status) = 'approved') AS ap,
         count(*) FILTER (WHERE lower(auth_status) = 'declined') AS de,
         count(*) FILTER (WHERE auth_id IN (SELECT auth_id FROM flag)) AS fl
  FROM ua
)
SELECT (SELECT count(*) FROM merchants) AS merchants,
  (SELECT count(*) FROM merchants WHERE merchant_id IN (SELECT merchant_id FROM ua)) AS active_merchants,
  n AS authorizations, vol AS total_volume,
  CASE WHEN (n) > 0 THEN CAST(CAST((20000 * (ap) + (n)) // (2 * (n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) ELSE CAST(0 AS DECIMAL(10,2)) END AS approval_rate,
  CASE WHEN (n) > 0 THEN CAST(CAST((20000 * (de) + (n)) // (2 * (n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) ELSE CAST(0 AS DECIMAL(10,2)) END AS decline_rate,
  CASE WHEN (n) > 0 THEN CAST(CAST((20000 * (fl) + (n)) // (2 * (n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) ELSE CAST(0 AS DECIMAL(10,2)) END AS fraud_rate
FROM a
