-- industry_ranking
WITH ua AS (SELECT DISTINCT * FROM authorization_transactions WHERE merchant_id IS NOT NULL),
flag AS (SELECT DISTINCT auth_id, 1 AS flagged FROM fraud_events),
s AS (
  SELECT merchant_id, count(*) AS n, count(amount) AS amounts, CAST(coalesce(sum(amount), 0) * 100 AS HUGEINT) AS cents,
    count(*) FILTER (WHERE lower(auth_status) = 'approved') AS approved, count(flagged) AS flagged
  FROM ua LEFT JOIN flag USING (auth_id) GROUP BY 1),
c AS (SELECT merchant_id, card_number_masked, count(*) AS times FROM ua GROUP BY 1, 2),
r AS (SELECT merchant_id, count(*) AS n, count(*) FILTER (WHERE times > 1) AS again FROM c GROUP BY 1),
hundredths AS (
  SELECT merchant_id, 'ticket' AS measure, sign(cents) * ((2 * abs(cents) + amounts) // (2 * amounts)) AS h FROM s WHERE amounts > 0
  UNION ALL SELECT merchant_id, 'volume', cents FROM s
  UNION ALL SELECT merchant_id, 'approval_rate', (20000 * approved + n) // (2 * n) FROM s
  UNION ALL SELECT merchant_id, 'fraud_rate', (20000 * flagged + n) // (2 * n) FROM s
  UNION ALL SELECT merchant_id, 'repeat_rate', (20000 * again + n) // (2 * n) FROM r),
v AS (
  SELECT merchant_id, measure, mcc, h, CASE measure WHEN 'fraud_rate' THEN h ELSE -h END AS badness
  FROM hundredths JOIN merchants USING (merchant_id) WHERE mcc IS NOT NULL),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY measure, mcc ORDER BY badness) AS rank, count(*) OVER (PARTITION BY measure, mcc) AS peers,
    rank() OVER (PARTITION BY measure, mcc ORDER BY badness DESC) AS from_last, count(*) OVER (PARTITION BY measure, mcc, h) AS equal
  FROM v)
SELECT merchant_id, measure, mcc, CAST(h * 0.01 AS DECIMAL(28,2)) AS value, rank, peers,
  CASE WHEN peers > 1 THEN
    CAST((20000 * (peers - rank - equal + 1) + peers - 1) // (2 * (peers - 1)) * 0.01 AS DECIMAL(10,2)) END AS ahead_of_pct
FROM ranked
