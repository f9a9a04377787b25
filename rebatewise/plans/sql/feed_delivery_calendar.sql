WITH files AS (
  SELECT *, NULLIF(regexp_replace(regexp_replace(partner_id, '@EDGE@', '', 'g'), '\.0$', ''), '') AS sender,
         regexp_full_match(period_month, '[0-9]{4}-(0[1-9]|1[0-2])') AS is_month
  FROM feed_batches
),
months AS (
  SELECT strftime(unnest(generate_series(min(CAST(period_month || '-01' AS DATE)),
                                         max(CAST(period_month || '-01' AS DATE)), INTERVAL 1 MONTH)), '%Y-%m') AS month
  FROM files WHERE is_month
),
senders AS (SELECT partner_id FROM silver_partner UNION SELECT sender FROM files)
SELECT s.partner_id, m.month AS period_month, count(DISTINCT f.batch_id) AS files, count(r.batch_id) AS lines,
       min(f.received_at) AS first_received_at, count(f.batch_id) = 0 AS is_missing
FROM senders s CROSS JOIN months m
LEFT JOIN files f ON f.sender = s.partner_id AND f.period_month = m.month
LEFT JOIN rebate_feed r ON r.batch_id = f.batch_id
WHERE s.partner_id IS NOT NULL
GROUP BY s.partner_id, m.month
