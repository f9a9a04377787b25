WITH cleaned AS (
  SELECT *, NULLIF(regexp_replace(regexp_replace(affiliate_id, '@EDGE@', '', 'g'), '\.0$', ''), '') AS shop,
         NULLIF(regexp_replace(regexp_replace(partner_id, '@EDGE@', '', 'g'), '\.0$', ''), '') AS partner
  FROM classified
)
SELECT transaction_id, count(*) AS rebate_lines, count(*) FILTER (WHERE is_exception) AS exception_lines,
       coalesce(sum(net_amount), 0) AS total_rebate_amount, count(DISTINCT shop) AS shop_count,
       count(DISTINCT partner) AS partner_count,
       count(DISTINCT shop) < 2 AND count(DISTINCT partner) < 2 AS is_consistent
FROM cleaned GROUP BY transaction_id
