-- health_by_period
WITH ua AS (SELECT DISTINCT * FROM authorization_transactions),
flag AS (SELECT DISTINCT auth_id FROM fraud_events WHERE auth_id IS NOT NULL),
presets(preset, lo, hi) AS (VALUES
  ('Today', CAST(DATE '2025-12-31' AS TIMESTAMP), TIMESTAMP '2026-01-01 00:00:00'),
  ('7d', CAST(DATE '2025-12-24' AS TIMESTAMP), TIMESTAMP '2026-01-01 00:00:00'),
  ('30d', CAST(DATE '2025-12-01' AS TIMESTAMP), TIMESTAMP '2026-01-01 00:00:00'),
  ('90d', CAST(DATE '2025-10-02' AS TIMESTAMP), TIMESTAMP '2026-01-01 00:00:00'),
  ('YTD', CAST(DATE '2025-01-01' AS TIMESTAMP), TIMESTAMP '2026-01-01 00:00:00'),
  ('All Time', NULL, NULL)
),
c AS (
  SELECT m.merchant_id, p.preset,
    count(u.auth_id) AS n,
    count(u.auth_id) FILTER (WHERE lower(u.auth_status) = 'approved') AS ap,
    count(f.auth_id) AS fl
  FROM merchants m CROSS JOIN presets p
  LEFT JOIN ua u ON u.merchant_id = m.merchant_id AND (p.lo IS NULL OR (u.transaction_time >= p.lo AND u.transaction_time < p.hi))
  LEFT JOIN flag f ON f.auth_id = u.auth_id
  GROUP BY 1, 2
)
SELECT merchant_id, preset,
  CASE WHEN (n) > 0 THEN CAST(CAST((2 * (5500 * (n) + 3000 * (ap) - 2000 * (fl)) + (n)) // (2 * (n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) ELSE CAST(55 AS DECIMAL(10,2)) END AS health_score,
  CASE WHEN (n) > 0 THEN CAST(CAST((20000 * (ap) + (n)) // (2 * (n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) ELSE CAST(0 AS DECIMAL(10,2)) END AS approval_rate,
  CASE WHEN (n) > 0 THEN CAST(CAST((20000 * (fl) + (n)) // (2 * (n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) ELSE CAST(0 AS DECIMAL(10,2)) END AS fraud_rate,
  CASE WHEN (n) > 0 AND (5500 * (n) + 3000 * (ap) - 2000 * (fl)) >= 8000 * (n) THEN 'Good' WHEN (n) > 0 AND (5500 * (n) + 3000 * (ap) - 2000 * (fl)) >= 6000 * (n) THEN 'Fair' ELSE 'Poor' END AS status
FROM c
