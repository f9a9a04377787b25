SELECT CAST(count(CASE WHEN NOT is_silent_shop THEN 1 END) AS BIGINT) AS active_count,
       CAST(count(CASE WHEN is_silent_shop THEN 1 END) AS BIGINT) AS silent_count FROM mart_summary
