-- search_segment_shares
WITH ua AS (SELECT DISTINCT * FROM authorization_transactions),
cards AS (
  SELECT merchant_id, card_number_masked, count(*) AS txn_count, sum(amount) AS spend_sum, count(amount) AS spend_n,
    CAST(sum(amount) * 100 AS DOUBLE) / nullif(count(amount), 0) / 100 AS mean_spend
  FROM ua WHERE merchant_id IS NOT NULL
  GROUP BY 1, 2
),
cut AS (SELECT merchant_id, quantile_cont(mean_spend, 0.75) AS cutoff FROM cards GROUP BY merchant_id),
x AS (SELECT cards.*, cut.cutoff FROM cards LEFT JOIN cut USING (merchant_id)),
seg AS (SELECT merchant_id,
  count(*) FILTER (WHERE txn_count = 1) AS one_time,
  count(*) FILTER (WHERE txn_count BETWEEN 2 AND 10) AS regular,
  count(*) FILTER (WHERE mean_spend > cutoff) AS high_spender
FROM x GROUP BY merchant_id),
lab(position, segment) AS (VALUES (1, 'High Spenders'), (2, 'Regular'), (3, 'One-time')),
sh AS (
  SELECT m.merchant_id, l.position, l.segment,
    coalesce(CASE l.position WHEN 1 THEN s.high_spender WHEN 2 THEN s.regular ELSE s.one_time END, 0) AS cnt,
    coalesce(s.high_spender + s.regular + s.one_time, 0) AS tot
  FROM merchants m CROSS JOIN lab l LEFT JOIN seg s ON s.merchant_id = m.merchant_id
),
shares AS (
  SELECT merchant_id, CAST(position AS INTEGER) AS position, segment, CAST(cnt AS BIGINT) AS count,
    CAST(CASE WHEN tot > 0 THEN (200 * cnt + tot) // (2 * tot) ELSE 0 END AS INTEGER) AS share_pct
  FROM sh
)
SELECT * FROM shares WHERE contains(lower(segment), 'spend')
