SELECT state, CAST(count(*) AS BIGINT) AS silent_count FROM mart_summary WHERE is_silent_shop AND state IS NOT NULL GROUP BY state ORDER BY silent_count DESC, state
