SELECT affiliate_id, affiliate_name, state, program_tier, partner_name, exception_count AS flagged_transactions
FROM mart_summary WHERE is_silent_shop ORDER BY flagged_transactions DESC, affiliate_id
