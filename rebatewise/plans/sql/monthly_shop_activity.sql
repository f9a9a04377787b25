SELECT s.rebate_month, CAST(count(*) AS BIGINT) AS active_shops,
       CAST(count(CASE WHEN s.rebate_month = b.first_m THEN 1 END) AS BIGINT) AS new_shops,
       CAST(count(CASE WHEN s.rebate_month = b.last_m THEN 1 END) AS BIGINT) AS last_seen_shops
FROM summary s JOIN (SELECT affiliate_id, min(rebate_month) AS first_m, max(rebate_month) AS last_m FROM summary GROUP BY affiliate_id) b
  ON s.affiliate_id = b.affiliate_id
GROUP BY s.rebate_month
