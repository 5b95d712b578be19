-- category_insights
WITH ua AS (SELECT DISTINCT * FROM authorization_transactions),
catn AS (SELECT mcc, min(encode(mcc_description)) AS cat_b FROM merchants WHERE mcc IS NOT NULL GROUP BY mcc),
g AS (
  SELECT u.merchant_id, u.mcc, decode(c.cat_b) AS category, CAST(sum(u.amount) AS DECIMAL(28,2)) AS total_revenue,
    count(*) AS txn_count, CASE WHEN (count(u.amount)) > 0 THEN CAST(CAST(sign(CAST((sum(u.amount)) * 100 AS HUGEINT)) * ((2 * abs(CAST((sum(u.amount)) * 100 AS HUGEINT)) + (count(u.amount))) // (2 * (count(u.amount)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS avg_ticket
  FROM ua u LEFT JOIN catn c ON c.mcc = u.mcc
  WHERE u.merchant_id IS NOT NULL
  GROUP BY u.merchant_id, u.mcc, c.cat_b
),
ci AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY merchant_id ORDER BY total_revenue DESC NULLS FIRST,
    encode(mcc) ASC NULLS LAST, encode(category) ASC NULLS LAST) AS INTEGER) AS rank
  FROM g QUALIFY rank <= 8
)
SELECT merchant_id, mcc, category, total_revenue, txn_count, avg_ticket, rank FROM ci
