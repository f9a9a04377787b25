SELECT program_tier, CAST(count(*) AS BIGINT) AS site_count FROM mart_summary GROUP BY program_tier ORDER BY site_count DESC, program_tier NULLS LAST
