SELECT 'not_null' AS test_type, model, column_name, CAST(v AS BIGINT) AS violations, v = 0 AS passed FROM not_null_counts
UNION ALL
SELECT 'unique', d.model, d.column_name, CAST(coalesce(r.n, 0) AS BIGINT), coalesce(r.n, 0) = 0
FROM (VALUES ('staged_affiliates', 'affiliate_id'), ('staged_partners', 'partner_id'), ('classified_rebates', 'unique_key'),
             ('affiliate_dimension', 'affiliate_id'), ('partner_dimension', 'partner_id'), ('partner_dimension_mart', 'partner_id'),
             ('payout_fact', 'rebate_payout_id'), ('affiliate_summary_mart', 'affiliate_id')) AS d(model, column_name)
LEFT JOIN (SELECT model, column_name, count(*) AS n FROM repeated GROUP BY model, column_name) r
  ON d.model = r.model AND d.column_name = r.column_name
UNION ALL
SELECT 'unique_combination', 'staged_transactions', 'transaction_id,partner_id,memo', CAST(count(*) AS BIGINT), count(*) = 0
FROM (SELECT 1 FROM staged GROUP BY transaction_id, partner_id, memo HAVING count(*) > 1)
UNION ALL
SELECT 'relationships', 'staged_transactions', 'affiliate_id', CAST(count(*) AS BIGINT), count(*) = 0
FROM staged s WHERE s.affiliate_id IS NOT NULL AND s.affiliate_id NOT IN (SELECT affiliate_id FROM affiliate_feed WHERE affiliate_id IS NOT NULL)
UNION ALL
SELECT 'relationships', 'payout_fact', 'partner_id', CAST(count(*) AS BIGINT), count(*) = 0
FROM payouts f WHERE f.partner_id IS NOT NULL AND f.partner_id NOT IN (SELECT partner_id FROM partner_dim WHERE partner_id IS NOT NULL)
UNION ALL
SELECT 'singular', 'affiliate_summary_mart', 'is_silent_shop', CAST(count(*) AS BIGINT), count(*) = 0
FROM (SELECT sum(CAST(is_silent_shop AS INTEGER)) AS t FROM mart_summary) WHERE t = 0
