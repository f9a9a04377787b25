SELECT (SELECT CAST(coalesce(sum(rebate_amount), 0) AS DECIMAL(38,2)) FROM payouts) AS total_payout,
       (SELECT CAST(count(CASE WHEN NOT is_silent_shop THEN 1 END) AS BIGINT) FROM mart_summary) AS active_count,
       (SELECT CAST(count(CASE WHEN is_silent_shop THEN 1 END) AS BIGINT) FROM mart_summary) AS silent_count,
       (SELECT coalesce(CASE WHEN sum(total_transactions) <> 0 THEN 100.0 * CAST(sum(exception_count) AS DOUBLE) / CAST(sum(total_transactions) AS DOUBLE) END, 0.0) FROM mart_summary) AS exception_rate
