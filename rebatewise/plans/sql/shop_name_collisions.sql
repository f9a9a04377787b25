SELECT normalized_name, st AS state, CAST(count(*) AS BIGINT) AS shop_count, list_sort(list(affiliate_id)) AS affiliate_ids
FROM (SELECT DISTINCT normalized_name, upper(state) AS st, affiliate_id FROM silver_affiliate
      WHERE affiliate_id IS NOT NULL AND normalized_name IS NOT NULL AND state IS NOT NULL)
GROUP BY normalized_name, st HAVING count(*) >= 2
