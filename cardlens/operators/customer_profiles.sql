-- customer_profiles
WITH ua AS (SELECT DISTINCT * FROM authorization_transactions),
cards AS (
  SELECT merchant_id, card_number_masked, count(*) AS txn_count, sum(amount) AS spend_sum, count(amount) AS spend_n,
    CAST(sum(amount) * 100 AS DOUBLE) / nullif(count(amount), 0) / 100 AS mean_spend
  FROM ua WHERE merchant_id IS NOT NULL
  GROUP BY 1, 2
),
cut AS (SELECT merchant_id, quantile_cont(mean_spend, 0.75) AS cutoff FROM cards GROUP BY merchant_id)
SELECT c.merchant_id, c.card_number_masked, c.txn_count, CAST(c.spend_sum AS DECIMAL(28,2)) AS total_spend,
  CASE WHEN (c.spend_n) > 0 THEN CAST(CAST(sign(CAST((c.spend_sum) * 100 AS HUGEINT)) * ((2 * abs(CAST((c.spend_sum) * 100 AS HUGEINT)) + (c.spend_n)) // (2 * (c.spend_n))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS mean_spend,
  CASE WHEN c.txn_count = 1 THEN 'One-time' WHEN c.txn_count <= 10 THEN 'Regular' ELSE 'Frequent' END AS segment,
  coalesce(c.mean_spend > cut.cutoff, false) AS high_spender
FROM cards c LEFT JOIN cut USING (merchant_id)
