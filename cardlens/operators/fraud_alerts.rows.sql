-- fraud_alerts: fixed columns, one row per listed item
WITH ua AS (SELECT DISTINCT * FROM authorization_transactions),
c AS (
  SELECT u.merchant_id, f.fraud_id, f.fraud_type, f.risk_score, f.fraud_reason AS reason, f.detected_time
  FROM fraud_events f JOIN ua u ON u.auth_id = f.auth_id
  WHERE u.merchant_id IS NOT NULL AND f.risk_score > 70
)
SELECT merchant_id, CAST(row_number() OVER (PARTITION BY merchant_id ORDER BY detected_time DESC NULLS FIRST, encode(fraud_id)) AS INTEGER) AS position,
  fraud_type, risk_score, reason, detected_time
FROM c QUALIFY position <= 5
