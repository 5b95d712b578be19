-- repeat_analysis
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
)
SELECT * FROM rep
