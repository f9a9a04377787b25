SELECT affiliate_id, rebate_month, partner_id, lines, partner_amount, shop_month_amount,
       CASE WHEN shop_month_amount <> 0 THEN CAST(partner_amount AS DOUBLE) / CAST(shop_month_amount AS DOUBLE) END AS partner_share
FROM (SELECT affiliate_id, rebate_month, partner_id, lines, partner_amount,
             CAST(sum(partner_amount) OVER (PARTITION BY affiliate_id, rebate_month) AS DECIMAL(38,8)) AS shop_month_amount
      FROM (SELECT affiliate_id, rebate_month, partner_id, CAST(count(*) AS BIGINT) AS lines,
                   CAST(coalesce(sum(net_amount), 0) AS DECIMAL(38,8)) AS partner_amount
            FROM rebate_g WHERE affiliate_id IS NOT NULL AND rebate_month IS NOT NULL
            GROUP BY affiliate_id, rebate_month, partner_id))
