SELECT column_name, raw_text, CAST(count(*) AS BIGINT) AS lines FROM (
  SELECT 'transaction_date' AS column_name, date_text AS raw_text FROM rl_dated WHERE date_text IS NOT NULL AND tran_date IS NULL
  UNION ALL
  SELECT 'net_amount', t, FROM (SELECT NULLIF(regexp_replace(net_amount, '@EDGE@', '', 'g'), '') AS t FROM rebate_feed)
    WHERE t IS NOT NULL AND TRY_CAST(regexp_replace(t, '[$,\s]', '', 'g') AS DECIMAL(28,8)) IS NULL
  UNION ALL
  SELECT 'gross_sales', t FROM (SELECT NULLIF(regexp_replace(gross_sales, '@EDGE@', '', 'g'), '') AS t FROM rebate_feed)
    WHERE t IS NOT NULL AND TRY_CAST(regexp_replace(t, '[$,\s]', '', 'g') AS DECIMAL(28,8)) IS NULL
) GROUP BY column_name, raw_text
