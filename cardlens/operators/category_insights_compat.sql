-- category_insights_compat
WITH g AS (
  SELECT a.merchant_id, a.mcc, m.mcc_description AS category,
    CAST(sum(a.amount) AS DECIMAL(28,2)) AS total_revenue, count(*) AS txn_count
  FROM authorization_transactions a LEFT JOIN merchants m ON m.mcc = a.mcc
  WHERE a.merchant_id IS NOT NULL
  GROUP BY a.merchant_id, a.mcc, m.mcc_description
),
tick AS (
  SELECT merchant_id, mcc, CASE WHEN (count(amount)) > 0 THEN CAST(CAST(sign(CAST((sum(amount)) * 100 AS HUGEINT)) * ((2 * abs(CAST((sum(amount)) * 100 AS HUGEINT)) + (count(amount))) // (2 * (count(amount)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS avg_ticket
  FROM authorization_transactions WHERE merchant_id IS NOT NULL GROUP BY merchant_id, mcc
)
SELECT g.merchant_id, g.mcc, g.category, g.total_revenue, g.txn_count, t.avg_ticket,
  CAST(row_number() OVER (PARTITION BY g.merchant_id ORDER BY g.total_revenue DESC NULLS FIRST,
    encode(g.mcc) ASC NULLS LAST, encode(g.category) ASC NULLS LAST) AS INTEGER) AS rank
FROM g JOIN tick t ON t.merchant_id = g.merchant_id AND t.mcc IS NOT DISTINCT FROM g.mcc
QUALIFY rank <= 8
