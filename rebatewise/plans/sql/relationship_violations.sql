SELECT 'staged_affiliate' AS check_name, s.affiliate_id AS child_key FROM staged s
WHERE s.affiliate_id IS NOT NULL AND s.affiliate_id NOT IN (SELECT affiliate_id FROM affiliate_feed WHERE affiliate_id IS NOT NULL)
UNION ALL
SELECT 'payout_partner', f.partner_id FROM payouts f
WHERE f.partner_id IS NOT NULL AND f.partner_id NOT IN (SELECT partner_id FROM partner_dim WHERE partner_id IS NOT NULL)
