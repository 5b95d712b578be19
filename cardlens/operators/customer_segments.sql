-- customer_segments
WITH ua AS (SELECT DISTINCT * FROM authorization_transactions),
cards AS (
  SELECT merchant_id, card_number_masked, count(*) AS txn_count, sum(amount) AS spend_sum, count(amount) AS spend_n,
    CAST(sum(amount) * 100 AS DOUBLE) / nullif(count(amount), 0) / 100 AS mean_spend
  FROM ua WHERE merchant_id IS NOT NULL
  GROUP BY 1, 2
),
cut AS (SELECT merchant_id, quantile_cont(mean_spend, 0.75) AS cutoff FROM cards GROUP BY merchant_id),
x AS (SELECT cards.*, cut.cutoff FROM cards LEFT JOIN cut USING (merchant_id))
SELECT merchant_id,
  count(*) FILTER (WHERE txn_count = 1) AS one_time,
  count(*) FILTER (WHERE txn_count BETWEEN 2 AND 10) AS regular,
  count(*) FILTER (WHERE mean_spend > cutoff) AS high_spender
FROM x GROUP BY merchant_id
