SELECT (SELECT CAST(count(DISTINCT affiliate_id) AS BIGINT) FROM affiliate_g) AS total_affiliates,
       a.active AS active_latest_month,
       CAST(greatest((SELECT count(DISTINCT affiliate_id) FROM affiliate_g) - a.active, 0) AS BIGINT) AS inactive_latest_month,
       (SELECT CAST(count(*) AS BIGINT) FROM declines) AS decline_alert_count,
       a.total AS total_latest_month_rebates,
       l.latest_month AS latest_rebate_month,
       TIMESTAMP '@RUN_TS@' AS as_of_timestamp
FROM latest l
CROSS JOIN (SELECT CAST(count(DISTINCT r.affiliate_id) AS BIGINT) AS active,
                   CAST(coalesce(sum(r.net_amount), 0) AS DECIMAL(38,8)) AS total
            FROM rebate_g r, latest l2 WHERE r.rebate_month = l2.latest_month) a
