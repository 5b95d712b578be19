-- period_over_period: December 2025 against the 31 days before it
WITH ua AS (
  SELECT DISTINCT *, CAST(transaction_time AS DATE) >= DATE '2025-12-01' AS now,
    auth_id IN (SELECT auth_id FROM fraud_events WHERE auth_id IS NOT NULL) AS flagged
  FROM authorization_transactions
  WHERE CAST(transaction_time AS DATE) BETWEEN DATE '2025-10-31' AND DATE '2025-12-31'),
s AS (
  SELECT merchant_id,
    count(*) FILTER (WHERE now) AS n, count(*) FILTER (WHERE NOT now) AS p,
    CAST(coalesce(sum(amount) FILTER (WHERE now), 0) AS DECIMAL(28,2)) AS v,
    CAST(coalesce(sum(amount) FILTER (WHERE NOT now), 0) AS DECIMAL(28,2)) AS w,
    count(*) FILTER (WHERE now AND lower(auth_status) = 'approved') AS an,
    count(*) FILTER (WHERE NOT now AND lower(auth_status) = 'approved') AS ap,
    count(*) FILTER (WHERE now AND lower(auth_status) = 'declined') AS dn,
    count(*) FILTER (WHERE NOT now AND lower(auth_status) = 'declined') AS dp,
    count(*) FILTER (WHERE now AND flagged) AS fn,
    count(*) FILTER (WHERE NOT now AND flagged) AS fp
  FROM ua WHERE merchant_id IS NOT NULL GROUP BY 1),
-- Each change as a whole numerator over a positive denominator, in hundredths.
q AS (
  SELECT *, n * p AS d, 10000 * (an * p - ap * n) AS a, 10000 * (dn * p - dp * n) AS b, 10000 * (fn * p - fp * n) AS c,
    CAST(w * 100 AS HUGEINT) AS wc, CAST((v - w) * 100 AS HUGEINT) * 10000 AS g
  FROM s)
SELECT m.merchant_id, coalesce(n, 0) AS authorizations, coalesce(p, 0) AS previous_authorizations,
  coalesce(v, 0) AS volume, coalesce(w, 0) AS previous_volume,
  CASE WHEN wc > 0 THEN CAST(CAST(sign(g) * ((2 * abs(g) + wc) // (2 * wc)) AS DECIMAL(30,0)) * 0.01 AS DECIMAL(28,2)) END AS volume_change_pct,
  CASE WHEN d > 0 THEN CAST(sign(a) * ((2 * abs(a) + d) // (2 * d)) * 0.01 AS DECIMAL(10,2)) END AS approval_change,
  CASE WHEN d > 0 THEN CAST(sign(b) * ((2 * abs(b) + d) // (2 * d)) * 0.01 AS DECIMAL(10,2)) END AS decline_change,
  CASE WHEN d > 0 THEN CAST(sign(c) * ((2 * abs(c) + d) // (2 * d)) * 0.01 AS DECIMAL(10,2)) END AS fraud_change
FROM merchants m LEFT JOIN q USING (merchant_id)
