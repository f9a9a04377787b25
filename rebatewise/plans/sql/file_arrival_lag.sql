SELECT partner_id, CAST(count(*) AS BIGINT) AS files, avg(lag) AS mean_lag_days, max(lag) AS max_lag_days,
       CAST(count(CASE WHEN lag > 30 THEN 1 END) AS BIGINT) AS late_files
FROM (SELECT partner_id, (epoch(received_at) - epoch(CAST(CAST(period_month || '-01' AS DATE) + INTERVAL 1 MONTH AS TIMESTAMP))) / 86400.0 AS lag FROM feed_batches)
GROUP BY partner_id
