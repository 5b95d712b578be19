-- merchant_alerts: fixed columns, one row per listed item
WITH ua AS (SELECT DISTINCT * FROM authorization_transactions),
cards AS (
  SELECT merchant_id, card_number_masked, count(*) AS txn_count, sum(amount) AS spend_sum, count(amount) AS spend_n,
    CAST(sum(amount) * 100 AS DOUBLE) / nullif(count(amount), 0) / 100 AS mean_spend
  FROM ua WHERE merchant_id IS NOT NULL
  GROUP BY 1, 2
),
rep AS (
  SELECT merchant_id,
    CAST(CAST((20000 * (count(*) FILTER (WHERE txn_count > 1)) + (count(*))) // (2 * (count(*))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS repeat_rate,
    CAST(CAST((20000 * (count(*) FILTER (WHERE txn_count = 1)) + (count(*))) // (2 * (count(*))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS new_customer_rate,
    count(card_number_masked) AS total_customers
  FROM cards GROUP BY merchant_id
),
flag AS (SELECT DISTINCT auth_id FROM fraud_events WHERE auth_id IS NOT NULL),
hs AS (
  SELECT m.merchant_id,
    count(u.auth_id) AS n,
    count(u.auth_id) FILTER (WHERE lower(u.auth_status) = 'approved') AS ap,
    count(u.auth_id) FILTER (WHERE lower(u.auth_status) = 'declined') AS de,
    count(f.auth_id) AS fl
  FROM merchants m LEFT JOIN ua u ON u.merchant_id = m.merchant_id LEFT JOIN flag f ON f.auth_id = u.auth_id
  GROUP BY m.merchant_id
),
hr AS (
  SELECT merchant_id, CASE WHEN (n) > 0 THEN CAST(CAST((20000 * (ap) + (n)) // (2 * (n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) ELSE CAST(0 AS DECIMAL(10,2)) END AS approval_rate, CASE WHEN (n) > 0 THEN CAST(CAST((20000 * (fl) + (n)) // (2 * (n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) ELSE CAST(0 AS DECIMAL(10,2)) END AS fraud_rate, CASE WHEN (n) > 0 THEN CAST(CAST((20000 * (de) + (n)) // (2 * (n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) ELSE CAST(0 AS DECIMAL(10,2)) END AS decline_rate,
    CASE WHEN n > 0 AND (5500 * n + 3000 * ap - 2000 * fl) >= 8000 * n THEN 'Good'
         WHEN n > 0 AND (5500 * n + 3000 * ap - 2000 * fl) >= 6000 * n THEN 'Fair' ELSE 'Poor' END AS status,
    CASE WHEN n > 0 THEN CAST(CAST((2 * (5500 * n + 3000 * ap - 2000 * fl) + n) // (2 * n) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2))
         ELSE CAST(55 AS DECIMAL(10,2)) END AS health_score
  FROM hs
),
ind AS (
  SELECT mcc, count(*) AS txn_count, count(amount) AS amounts_counted, sum(amount) AS s
  FROM ua WHERE mcc IS NOT NULL GROUP BY mcc
),
mt AS (SELECT merchant_id, sum(amount) AS s, count(amount) AS c FROM ua WHERE merchant_id IS NOT NULL GROUP BY 1),
bench AS (
  SELECT m.merchant_id, CASE WHEN (mt.c) > 0 THEN CAST(CAST(sign(CAST((mt.s) * 100 AS HUGEINT)) * ((2 * abs(CAST((mt.s) * 100 AS HUGEINT)) + (mt.c)) // (2 * (mt.c))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS merchant_ticket, CASE WHEN (i.amounts_counted) > 0 THEN CAST(CAST(sign(CAST((i.s) * 100 AS HUGEINT)) * ((2 * abs(CAST((i.s) * 100 AS HUGEINT)) + (i.amounts_counted)) // (2 * (i.amounts_counted))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS industry_ticket,
    CASE WHEN mt.c > 0 THEN CAST(CAST(sign((CAST(mt.s * 100 AS HUGEINT) * i.amounts_counted - CAST(i.s * 100 AS HUGEINT) * mt.c)) * ((2 * abs((CAST(mt.s * 100 AS HUGEINT) * i.amounts_counted - CAST(i.s * 100 AS HUGEINT) * mt.c)) + (mt.c * i.amounts_counted)) // (2 * (mt.c * i.amounts_counted))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS performance_gap
  FROM merchants m JOIN mt ON mt.merchant_id = m.merchant_id JOIN ind i ON i.mcc = m.mcc WHERE i.amounts_counted > 0
),
tr AS (
  SELECT merchant_id,
    CAST(CAST((20000 * (count(*) FILTER (WHERE lower(auth_status) = 'approved')) + (count(*))) // (2 * (count(*))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS approval_rate,
    CAST(CAST((20000 * (count(*) FILTER (WHERE lower(auth_status) = 'declined')) + (count(*))) // (2 * (count(*))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS decline_rate
  FROM ua WHERE merchant_id IS NOT NULL GROUP BY 1
),
fig AS (
  SELECT m.merchant_id,
    coalesce(ps.avg_ticket, 0) AS tk, coalesce(b.industry_ticket, 0) AS ind,
    coalesce(r.repeat_rate, 0) AS rep, coalesce(tr.approval_rate, 0) AS appr,
    coalesce(tr.decline_rate, 0) AS decl, h.fraud_rate AS fr,
    b.merchant_ticket, b.performance_gap
  FROM merchants m
  LEFT JOIN (SELECT merchant_id, CASE WHEN (count(amount)) > 0 THEN CAST(CAST(sign(CAST((sum(amount)) * 100 AS HUGEINT)) * ((2 * abs(CAST((sum(amount)) * 100 AS HUGEINT)) + (count(amount))) // (2 * (count(amount)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS avg_ticket FROM ua WHERE merchant_id IS NOT NULL GROUP BY 1) ps USING (merchant_id)
  LEFT JOIN bench b USING (merchant_id)
  LEFT JOIN rep r USING (merchant_id)
  LEFT JOIN tr USING (merchant_id)
  LEFT JOIN hr h USING (merchant_id)
),
cand AS (
  SELECT merchant_id, 1 AS k, 'Fraud Spike Detected' AS title, 'critical' AS type FROM fig WHERE fr > 3
  UNION ALL SELECT merchant_id, 2, 'Decline Rate Surge', 'warning' FROM fig WHERE decl > 15
  UNION ALL SELECT merchant_id, 3, 'Systems Normal', 'info' FROM fig WHERE fr <= 3 AND decl <= 15
)
SELECT merchant_id, CAST(row_number() OVER (PARTITION BY merchant_id ORDER BY k) AS INTEGER) AS position, title, type FROM cand
