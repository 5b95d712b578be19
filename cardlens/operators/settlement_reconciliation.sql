-- settlement_reconciliation
WITH ua AS (SELECT DISTINCT * FROM authorization_transactions),
sd AS (SELECT DISTINCT * FROM settlement_transactions WHERE lower(settlement_status) IN ('settled', 'completed')),
c AS (
  SELECT auth_id, count(*) AS complete_settlements, any_value(settlement_amount) AS settled,
    any_value(upper(settlement_currency)) AS currency
  FROM sd GROUP BY 1),
j AS (
  SELECT auth_id, merchant_id, amount, coalesce(lower(auth_status) = 'approved', false) AS approved,
    coalesce(complete_settlements, 0) AS complete_settlements, settled, currency
  FROM ua LEFT JOIN c USING (auth_id))
SELECT auth_id, 'unsettled' AS finding, merchant_id, amount, complete_settlements, NULL AS difference
FROM j WHERE approved AND complete_settlements = 0
UNION ALL
SELECT auth_id, 'not_approved', merchant_id, amount, complete_settlements, NULL FROM j WHERE NOT approved AND complete_settlements > 0
UNION ALL
SELECT auth_id, 'settled_again', merchant_id, amount, complete_settlements, NULL FROM j WHERE complete_settlements > 1
UNION ALL
SELECT auth_id, 'amount_differs', merchant_id, amount, complete_settlements, settled - amount
FROM j WHERE complete_settlements = 1 AND currency = 'USD' AND settled <> amount
UNION ALL
SELECT auth_id, 'unknown_authorization', NULL, NULL, complete_settlements, NULL FROM c ANTI JOIN ua USING (auth_id)
