-- merchant_directory
SELECT merchant_id, merchant_name,
  row_number() OVER (ORDER BY encode(merchant_name) ASC NULLS LAST, merchant_id) AS position
FROM merchants
