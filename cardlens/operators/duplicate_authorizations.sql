-- duplicate_authorizations
SELECT auth_id, max(merchant_id) AS merchant_id, count(*) AS copies
FROM authorization_transactions GROUP BY auth_id HAVING count(*) > 1
