-- weekly_activity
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
w(day, weight) AS (VALUES (1, 0.12), (2, 0.15), (3, 0.18), (4, 0.17), (5, 0.22), (6, 0.31), (7, 0.28)),
obs AS (
  SELECT merchant_id, CAST(isodow(transaction_time) AS INTEGER) AS day, count(DISTINCT card_number_masked) AS observed_active
  FROM ua WHERE merchant_id IS NOT NULL AND transaction_time IS NOT NULL
  GROUP BY 1, 2
)
SELECT m.merchant_id, CAST(w.day AS INTEGER) AS day,
  CAST(round(CAST(coalesce(r.total_customers, 0) AS DECIMAL(20,0)) * CAST(w.weight AS DECIMAL(3,2)), 0) AS BIGINT) AS estimated_active,
  CAST(coalesce(o.observed_active, 0) AS BIGINT) AS observed_active
FROM merchants m CROSS JOIN w
LEFT JOIN rep r ON r.merchant_id = m.merchant_id
LEFT JOIN obs o ON o.merchant_id = m.merchant_id AND o.day = w.day
