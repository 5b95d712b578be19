-- card_velocity_flags
WITH tries AS (
  SELECT merchant_id, card_number_masked, transaction_time AS t, amount, 0 AS blocked
  FROM (SELECT DISTINCT * FROM authorization_transactions)
  UNION ALL
  SELECT merchant_id, card_number_masked, transaction_time, amount, 1 FROM blocked_authorizations),
w AS (
  SELECT merchant_id, card_number_masked, t, count(*) OVER h AS n, sum(blocked) OVER h AS b, sum(amount) OVER h AS a
  FROM tries WHERE merchant_id IS NOT NULL AND card_number_masked IS NOT NULL AND t IS NOT NULL
  WINDOW h AS (PARTITION BY merchant_id, card_number_masked ORDER BY t
    RANGE BETWEEN CURRENT ROW AND INTERVAL '59 minutes 59.999999 seconds' FOLLOWING))
SELECT merchant_id, card_number_masked, n AS peak_count, t AS peak_start, CAST(b AS BIGINT) AS peak_blocked,
  CAST(a AS DECIMAL(28,2)) AS peak_amount
FROM w WHERE n >= 5
QUALIFY row_number() OVER (PARTITION BY merchant_id, card_number_masked ORDER BY n DESC, t) = 1
