-- busiest_hours
WITH ua AS (SELECT DISTINCT * FROM authorization_transactions),
h AS (
  SELECT merchant_id, CAST(hour(transaction_time) AS INTEGER) AS hour, count(*) AS transaction_count,
    CAST(sum(amount) AS DECIMAL(28,2)) AS total_volume
  FROM ua WHERE merchant_id IS NOT NULL AND transaction_time IS NOT NULL
  GROUP BY 1, 2
),
r AS (SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY transaction_count DESC, hour) AS position FROM h)
SELECT merchant_id, CAST(position AS INTEGER) AS position, hour, transaction_count, total_volume FROM r WHERE position <= 3
