SELECT CAST(count(*) AS BIGINT) AS matched_rows, CAST(count(DISTINCT r.affiliate_id) AS BIGINT) AS matched_affiliates
FROM silver_rebate r WHERE r.affiliate_id IN (SELECT affiliate_id FROM silver_affiliate WHERE affiliate_id IS NOT NULL)
