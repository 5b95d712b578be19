-- ingest_payment_tables
SELECT 'merchants' AS table_name, (SELECT count(*) FROM merchants) AS rows_read,
  (SELECT count(*) FROM merchants) - count(*) AS duplicates_dropped,
  0 AS quarantined,
  count(*) - 0 AS rows_written
FROM (SELECT DISTINCT * FROM merchants)
UNION ALL
SELECT 'authorization_transactions' AS table_name, (SELECT count(*) FROM authorization_transactions) AS rows_read,
  (SELECT count(*) FROM authorization_transactions) - count(*) AS duplicates_dropped,
  count(*) FILTER (WHERE merchant_id IS NULL) AS quarantined,
  count(*) - count(*) FILTER (WHERE merchant_id IS NULL) AS rows_written
FROM (SELECT DISTINCT * FROM authorization_transactions)
UNION ALL
SELECT 'fraud_events' AS table_name, (SELECT count(*) FROM fraud_events) AS rows_read,
  (SELECT count(*) FROM fraud_events) - count(*) AS duplicates_dropped,
  count(*) FILTER (WHERE auth_id IS NULL) AS quarantined,
  count(*) - count(*) FILTER (WHERE auth_id IS NULL) AS rows_written
FROM (SELECT DISTINCT * FROM fraud_events)
UNION ALL
SELECT 'settlement_transactions' AS table_name, (SELECT count(*) FROM settlement_transactions) AS rows_read,
  (SELECT count(*) FROM settlement_transactions) - count(*) AS duplicates_dropped,
  count(*) FILTER (WHERE auth_id IS NULL) AS quarantined,
  count(*) - count(*) FILTER (WHERE auth_id IS NULL) AS rows_written
FROM (SELECT DISTINCT * FROM settlement_transactions)
