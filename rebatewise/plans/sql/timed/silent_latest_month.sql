SELECT 'affiliate_' || substr(sha256(concat_ws('|', a.affiliate_id, l.latest_month)), 1, 16) AS row_id,
       a.affiliate_id, 'affiliate' AS source, 'silent_shop' AS error_type, 'LOW' AS severity, 'affiliate_id' AS field,
       TIMESTAMP '@RUN_TS@' AS detected_at, 'open' AS status
FROM silver_affiliate a CROSS JOIN latest l
WHERE l.latest_month IS NOT NULL
  AND (a.affiliate_id IS NULL OR a.affiliate_id NOT IN (
       SELECT affiliate_id FROM silver_rebate WHERE tran_month = l.latest_month AND affiliate_id IS NOT NULL))
