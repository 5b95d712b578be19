-- monthly_merchant_reports: fixed columns, the number of payouts and their sums
WITH ua AS (
  SELECT DISTINCT *, date_trunc('month', transaction_time)::DATE AS month FROM authorization_transactions
  WHERE merchant_id IS NOT NULL AND transaction_time IS NOT NULL),
firsts AS (SELECT merchant_id, card_number_masked, min(month) AS first FROM ua GROUP BY 1, 2),
s AS (
  SELECT merchant_id, month, count(*) AS authorizations,
    CAST(coalesce(sum(amount) FILTER (WHERE lower(auth_status) = 'approved'), 0) AS DECIMAL(28,2)) AS approved_volume,
    count(DISTINCT card_number_masked) FILTER (WHERE month = first) AS new_customers,
    count(DISTINCT card_number_masked) FILTER (WHERE month > first) AS returning_customers,
    CAST(coalesce(sum(amount) FILTER (WHERE lower(auth_status) = 'approved' AND auth_id IN (SELECT auth_id FROM fraud_events WHERE auth_id IS NOT NULL)), 0)
      AS DECIMAL(28,2)) AS fraud_losses
  FROM ua LEFT JOIN firsts USING (merchant_id, card_number_masked) GROUP BY 1, 2),
p AS (
  SELECT merchant_id, month, count(DISTINCT coalesce(upper(settlement_currency), '')) AS currencies,
    coalesce(sum(settlement_amount), 0) - coalesce(sum(network_fee), 0) AS payout
  FROM (SELECT DISTINCT * FROM settlement_transactions) JOIN ua USING (auth_id)
  WHERE lower(settlement_status) IN ('settled', 'completed') GROUP BY 1, 2)
SELECT s.*, coalesce(currencies, 0) AS currencies, CAST(coalesce(payout, 0) AS DECIMAL(28,2)) AS payout
FROM s LEFT JOIN p USING (merchant_id, month)
