-- merchant_authorizations
SELECT DISTINCT * FROM authorization_transactions
