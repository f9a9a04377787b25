SELECT b.batch_id, CAST(coalesce(raw, 0) AS BIGINT) AS raw_lines, CAST(coalesce(dist, 0) AS BIGINT) AS distinct_lines,
       CAST(coalesce(raw, 0) - coalesce(dist, 0) AS BIGINT) AS repeated_lines
FROM feed_batches b
LEFT JOIN (SELECT batch_id, count(*) AS raw FROM rebate_lines GROUP BY batch_id) r ON b.batch_id = r.batch_id
LEFT JOIN (SELECT batch_id, count(*) AS dist FROM (SELECT DISTINCT batch_id, transaction_id, affiliate_id, partner_id, tran_date, memo, net_amount, gross_sales, bad_data_flag FROM rebate_lines) GROUP BY batch_id) d
  ON b.batch_id = d.batch_id
