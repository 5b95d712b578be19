-- authorizations_in_period
SELECT DISTINCT * FROM authorization_transactions
WHERE transaction_time >= TIMESTAMP '2025-12-01 00:00:00' AND transaction_time < TIMESTAMP '2026-01-01 00:00:00'
