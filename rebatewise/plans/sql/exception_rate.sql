SELECT coalesce(CASE WHEN sum(total_transactions) <> 0 THEN 100.0 * CAST(sum(exception_count) AS DOUBLE) / CAST(sum(total_transactions) AS DOUBLE) END, 0.0) AS exception_rate FROM mart_summary
