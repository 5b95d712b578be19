-- settlement_status
WITH ua AS (SELECT DISTINCT * FROM authorization_transactions),
sd AS (SELECT DISTINCT * FROM settlement_transactions),
ch AS (
  SELECT *, row_number() OVER (PARTITION BY auth_id ORDER BY settlement_date DESC NULLS LAST,
    encode(settlement_status) ASC NULLS LAST, settlement_amount ASC NULLS LAST, network_fee ASC NULLS LAST,
    encode(settlement_currency) ASC NULLS LAST) AS rn
  FROM sd
)
SELECT u.auth_id, CASE WHEN c.auth_id IS NULL THEN 'error' ELSE 'success' END AS status, u.merchant_id,
  CASE WHEN c.auth_id IS NOT NULL THEN coalesce(c.settlement_amount, CAST(0 AS DECIMAL(18,2))) END AS settlement_amount,
  c.settlement_currency AS currency, c.settlement_date AS date, c.settlement_status,
  CASE WHEN c.auth_id IS NOT NULL THEN coalesce(c.network_fee, CAST(0 AS DECIMAL(18,2))) END AS network_fee
FROM ua u LEFT JOIN ch c ON c.auth_id = u.auth_id AND c.rn = 1
