-- cohort_retention
WITH seen AS (
  SELECT DISTINCT merchant_id, card_number_masked, date_trunc('month', transaction_time)::DATE AS month
  FROM authorization_transactions
  WHERE merchant_id IS NOT NULL AND card_number_masked IS NOT NULL AND transaction_time IS NOT NULL),
firsts AS (SELECT merchant_id, card_number_masked, min(month) AS cohort_month FROM seen GROUP BY 1, 2),
sizes AS (SELECT merchant_id, cohort_month, count(*) AS cohort_customers FROM firsts GROUP BY 1, 2),
active AS (
  SELECT merchant_id, cohort_month, date_diff('month', cohort_month, month) AS months_since, count(*) AS active_customers
  FROM seen JOIN firsts USING (merchant_id, card_number_masked) GROUP BY 1, 2, 3)
SELECT merchant_id, cohort_month, months_since, cohort_customers, active_customers,
  CAST((20000 * active_customers + cohort_customers) // (2 * cohort_customers) * 0.01 AS DECIMAL(10,2)) AS retention_rate
FROM active JOIN sizes USING (merchant_id, cohort_month)
