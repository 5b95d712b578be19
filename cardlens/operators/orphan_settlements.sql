-- orphan_settlements
SELECT auth_id, settlement_amount, settlement_currency, settlement_date, settlement_status, network_fee, count(*) AS copies
FROM settlement_transactions s
WHERE NOT EXISTS (SELECT 1 FROM authorization_transactions a WHERE a.auth_id = s.auth_id)
GROUP BY ALL
