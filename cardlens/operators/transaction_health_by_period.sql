-- transaction_health_by_period
WITH ua AS (SELECT DISTINCT * FROM authorization_transactions),
presets(preset, lo, hi) AS (VALUES
  ('Today', CAST(DATE '2025-12-31' AS TIMESTAMP), TIMESTAMP '2026-01-01 00:00:00'),
  ('7d', CAST(DATE '2025-12-24' AS TIMESTAMP), TIMESTAMP '2026-01-01 00:00:00'),
  ('30d', CAST(DATE '2025-12-01' AS TIMESTAMP), TIMESTAMP '2026-01-01 00:00:00'),
  ('90d', CAST(DATE '2025-10-02' AS TIMESTAMP), TIMESTAMP '2026-01-01 00:00:00'),
  ('YTD', CAST(DATE '2025-01-01' AS TIMESTAMP), TIMESTAMP '2026-01-01 00:00:00'),
  ('All Time', NULL, NULL)
)
SELECT u.merchant_id, p.preset,
  CAST(CAST((20000 * (count(*) FILTER (WHERE lower(u.auth_status) = 'approved')) + (count(*))) // (2 * (count(*))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS approval_rate,
  CAST(CAST((20000 * (count(*) FILTER (WHERE lower(u.auth_status) = 'declined')) + (count(*))) // (2 * (count(*))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS decline_rate
FROM ua u JOIN presets p ON (p.lo IS NULL OR (u.transaction_time >= p.lo AND u.transaction_time < p.hi))
WHERE u.merchant_id IS NOT NULL
GROUP BY 1, 2
