-- authorizations_between_dates
SELECT DISTINCT * FROM authorization_transactions
WHERE transaction_time >= TIMESTAMP '2025-06-01 00:00:00' AND transaction_time < TIMESTAMP '2025-07-01 00:00:00'
