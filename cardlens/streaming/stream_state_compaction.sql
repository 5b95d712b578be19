-- stream_state_compaction
WITH k AS (SELECT DISTINCT auth_id, transaction_time::DATE AS sold FROM authorization_transactions),
ages AS (SELECT DATE '2025-12-31' - sold AS age_days, count(*) AS keys FROM k GROUP BY 1),
late AS (SELECT detected_time::DATE - sold AS delay FROM fraud_events JOIN k USING (auth_id))
SELECT age_days, keys,
  CASE WHEN age_days IS NOT NULL THEN (SELECT coalesce(sum(o.keys), 0)::BIGINT FROM ages o WHERE o.age_days > ages.age_days) END AS older_keys,
  CASE WHEN age_days IS NOT NULL THEN (SELECT count(*) FROM late WHERE delay > ages.age_days) END AS events_lost
FROM ages
