-- win_back_customers
WITH ua AS (
  SELECT DISTINCT * FROM authorization_transactions
  WHERE merchant_id IS NOT NULL AND card_number_masked IS NOT NULL AND transaction_time < TIMESTAMP '2026-01-01'),
c AS (
  SELECT merchant_id, card_number_masked, count(DISTINCT transaction_time::DATE) AS visits, min(transaction_time)::DATE AS first_visit,
    max(transaction_time)::DATE AS last_visit, CAST(sum(amount) AS DECIMAL(28,2)) AS total_spend
  FROM ua GROUP BY 1, 2)
SELECT merchant_id, card_number_masked, visits, last_visit, DATE '2025-12-31' - last_visit AS days_absent,
  CASE WHEN visits > 1 THEN
    CAST((200 * (last_visit - first_visit) + visits - 1) // (2 * (visits - 1)) * 0.01 AS DECIMAL(10,2)) END AS usual_gap_days,
  total_spend, row_number() OVER (PARTITION BY merchant_id ORDER BY total_spend DESC NULLS LAST, card_number_masked) AS position
FROM c WHERE last_visit <= DATE '2025-12-01'
