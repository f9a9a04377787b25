SELECT program_tier, CAST(sum(exception_count) AS BIGINT) AS flagged_transactions FROM mart_summary WHERE is_silent_shop AND program_tier IS NOT NULL GROUP BY program_tier ORDER BY flagged_transactions DESC, program_tier
