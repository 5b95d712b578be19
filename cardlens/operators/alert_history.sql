-- alert_history
WITH ua AS (SELECT DISTINCT * FROM authorization_transactions),
flag AS (SELECT DISTINCT auth_id, 1 AS flagged FROM fraud_events),
daily AS (
  SELECT merchant_id, transaction_time::DATE AS d, count(*) AS n, count(*) FILTER (WHERE lower(auth_status) = 'declined') AS de,
    count(flagged) AS fl
  FROM ua LEFT JOIN flag USING (auth_id) WHERE transaction_time IS NOT NULL GROUP BY 1, 2),
days AS (
  SELECT unnest(generate_series(min(transaction_time)::DATE, max(transaction_time)::DATE, INTERVAL 1 DAY))::DATE AS day
  FROM authorization_transactions),
rolling AS (
  SELECT m.merchant_id, day, coalesce(sum(n) OVER w, 0)::BIGINT AS n, coalesce(sum(de) OVER w, 0)::BIGINT AS de, coalesce(sum(fl) OVER w, 0)::BIGINT AS fl
  FROM merchants m CROSS JOIN days LEFT JOIN daily ON daily.merchant_id = m.merchant_id AND d = day
  WINDOW w AS (PARTITION BY m.merchant_id ORDER BY day ROWS BETWEEN 30 PRECEDING AND CURRENT ROW)),
on_alert AS (
  SELECT merchant_id, 'Fraud Spike Detected' AS title, day, (20000 * fl + n) // (2 * n) AS rate FROM rolling WHERE n > 0 AND (20000 * fl + n) // (2 * n) > 300
  UNION ALL
  SELECT merchant_id, 'Decline Rate Surge', day, (20000 * de + n) // (2 * n) FROM rolling WHERE n > 0 AND (20000 * de + n) // (2 * n) > 1500),
runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY merchant_id, title ORDER BY day) AS INTEGER) AS run FROM on_alert)
SELECT merchant_id, title, min(day) AS start_date, max(day) AS end_date, CAST(max(rate) * 0.01 AS DECIMAL(10,2)) AS peak_rate,
  arg_min(day, (-rate, day)) AS peak_date, max(day) = (SELECT max(day) FROM days) AS ongoing
FROM runs GROUP BY merchant_id, title, run
