-- settlement_lag
WITH ua AS (SELECT DISTINCT * FROM authorization_transactions),
sd AS (SELECT DISTINCT * FROM settlement_transactions),
r AS (
  SELECT merchant_id, upper(settlement_currency) AS currency, lower(settlement_status) AS status,
    CASE WHEN lower(settlement_status) IN ('settled', 'completed')
      THEN date_diff('day', CAST(transaction_time AS DATE), settlement_date) END AS lag
  FROM sd JOIN ua USING (auth_id) WHERE merchant_id IS NOT NULL),
s AS (
  SELECT merchant_id, currency, count(*) AS settlements, count(lag) AS timed_settlements,
    CAST(100 * sum(lag) AS BIGINT) AS total, max(lag) AS max_lag_days,
    count(*) FILTER (WHERE lag > 3) AS late_settlements, count(*) FILTER (WHERE status = 'failed') AS failed_settlements
  FROM r GROUP BY 1, 2)
SELECT * EXCLUDE (total), CASE WHEN timed_settlements > 0 THEN
  CAST(sign(total) * ((2 * abs(total) + timed_settlements) // (2 * timed_settlements)) * 0.01 AS DECIMAL(10,2)) END AS mean_lag_days
FROM s
