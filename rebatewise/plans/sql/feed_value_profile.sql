WITH cells AS (
  SELECT 'partner_feed' AS table_name, unnest(['partner_id', 'partner_name', 'partner_type']) AS column_name,
         unnest([partner_id, partner_name, partner_type]) AS value FROM partner_feed
  UNION ALL
  SELECT 'affiliate_feed', unnest(['affiliate_id', 'affiliate_name', 'parent_id', 'state', 'program_tier_id_tier']),
         unnest([affiliate_id, affiliate_name, parent_id, state, program_tier_id_tier]) FROM affiliate_feed
  UNION ALL
  SELECT 'rebate_feed', unnest(['transaction_id', 'affiliate_id', 'partner_id', 'transaction_date', 'memo',
                                'net_amount', 'gross_sales']),
         unnest([transaction_id, affiliate_id, partner_id, transaction_date, memo, net_amount, gross_sales])
  FROM rebate_feed
)
SELECT table_name, column_name,
       regexp_replace(regexp_replace(regexp_replace(value, '[0-9]+', '9', 'g'), '\p{L}+', 'a', 'g'),
           '[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g') AS pattern,
       count(*) AS lines, count(DISTINCT value) AS distinct_values, min(value) AS least_value, max(value) AS greatest_value
FROM cells GROUP BY ALL
