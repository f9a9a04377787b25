SELECT affiliate_id, affiliate_name, unified_parent_id, state, program_tier
FROM silver_affiliate a
WHERE a.affiliate_id IS NULL OR a.affiliate_id NOT IN (SELECT affiliate_id FROM silver_rebate WHERE affiliate_id IS NOT NULL)
