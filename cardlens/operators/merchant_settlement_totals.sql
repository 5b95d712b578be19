-- merchant_settlement_totals
WITH ua AS (SELECT DISTINCT * FROM authorization_transactions),
sd AS (SELECT DISTINCT * FROM settlement_transactions)
SELECT u.merchant_id, s.settlement_currency, s.settlement_status, count(*) AS settlements,
  CAST(sum(s.settlement_amount) AS DECIMAL(28,2)) AS settled_amount, CAST(sum(s.network_fee) AS DECIMAL(28,2)) AS network_fees
FROM sd s JOIN ua u ON u.auth_id = s.auth_id
WHERE u.merchant_id IS NOT NULL
GROUP BY 1, 2, 3
