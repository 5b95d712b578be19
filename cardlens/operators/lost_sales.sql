-- lost_sales
WITH ua AS (
  SELECT DISTINCT merchant_id AS m, card_number_masked AS c, transaction_time AS t, auth_id, amount, lower(auth_status) AS status
  FROM authorization_transactions
  WHERE merchant_id IS NOT NULL AND card_number_masked IS NOT NULL AND transaction_time IS NOT NULL),
gaps AS (
  SELECT *, t - lag(t) OVER w > INTERVAL 60 MINUTE AS apart FROM ua WINDOW w AS (PARTITION BY m, c ORDER BY t, auth_id)),
placed AS (SELECT *, count(*) FILTER (WHERE apart) OVER (PARTITION BY m, c ORDER BY t, auth_id) AS sale FROM gaps),
sales AS (
  SELECT m, c, sale, min(t) FILTER (WHERE status = 'declined') AS refused, max(t) FILTER (WHERE status = 'approved') AS approved,
    max(amount) FILTER (WHERE status = 'declined') AS amount
  FROM placed GROUP BY 1, 2, 3)
SELECT m AS merchant_id, c[1:6] AS card_range, count(*) AS sales, count(refused) AS refused_sales,
  count(*) FILTER (WHERE approved > refused) AS recovered_sales,
  CAST(coalesce(sum(amount) FILTER (WHERE refused IS NOT NULL AND (approved IS NULL OR approved <= refused)), 0) AS DECIMAL(28,2)) AS lost_amount
FROM sales GROUP BY 1, 2
