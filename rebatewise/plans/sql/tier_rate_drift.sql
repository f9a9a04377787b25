SELECT tier AS program_tier, rebate_month, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(gross_sales) AS DECIMAL(38,8)) AS gross_total, CAST(sum(net_amount) AS DECIMAL(38,8)) AS paid_total,
       CASE WHEN sum(gross_sales) <> 0 THEN CAST(sum(net_amount) AS DOUBLE) / CAST(sum(gross_sales) AS DOUBLE) END AS paid_rate,
       CAST(max(rate) AS DOUBLE) AS tier_rate,
       CASE WHEN sum(gross_sales) <> 0 THEN CAST(sum(net_amount) AS DOUBLE) / CAST(sum(gross_sales) AS DOUBLE) END - CAST(max(rate) AS DOUBLE) AS rate_gap
FROM (SELECT r.*, t.tier,
             CASE t.tier WHEN 1 THEN 0.05 WHEN 2 THEN 0.07 WHEN 3 THEN 0.10 WHEN 4 THEN 0.12 WHEN 5 THEN 0.15 ELSE 0.05 END AS rate
      FROM rebate_g r
      LEFT JOIN (SELECT affiliate_id,
                        CASE WHEN TRY_CAST(program_tier AS DECIMAL(38,6)) = floor(TRY_CAST(program_tier AS DECIMAL(38,6)))
                             THEN CAST(TRY_CAST(program_tier AS DECIMAL(38,6)) AS INTEGER) END AS tier
                 FROM affiliate_lookup) t ON r.affiliate_id = t.affiliate_id)
WHERE gross_sales IS NOT NULL AND net_amount IS NOT NULL AND rebate_month IS NOT NULL
GROUP BY tier, rebate_month
