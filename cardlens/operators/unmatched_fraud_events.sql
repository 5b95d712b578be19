-- unmatched_fraud_events
SELECT fraud_id, auth_id, fraud_type, risk_score, detected_time
FROM fraud_events f
WHERE NOT EXISTS (SELECT 1 FROM authorization_transactions a WHERE a.auth_id = f.auth_id)
