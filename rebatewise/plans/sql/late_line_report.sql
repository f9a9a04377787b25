SELECT b.partner_id, strftime(r.tran_date, '%Y-%m') AS purchase_month, CAST(count(*) AS BIGINT) AS late_lines,
       CAST(max((CAST(substr(b.period_month, 1, 4) AS INTEGER) * 12 + CAST(substr(b.period_month, 6, 2) AS INTEGER))
              - (year(r.tran_date) * 12 + month(r.tran_date))) AS INTEGER) AS max_months_late
FROM rebate_lines r JOIN feed_batches b ON r.batch_id = b.batch_id
WHERE r.tran_date IS NOT NULL AND strftime(r.tran_date, '%Y-%m') < b.period_month
GROUP BY b.partner_id, strftime(r.tran_date, '%Y-%m')
