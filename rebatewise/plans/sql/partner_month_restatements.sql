WITH firsts AS (
  SELECT r.partner_id, r.tran_date, r.net_amount, min(b.received_at) AS arrived
  FROM rebate_lines r JOIN feed_batches b ON r.batch_id = b.batch_id
  WHERE r.partner_id IS NOT NULL AND r.tran_date IS NOT NULL
  GROUP BY r.transaction_id, r.affiliate_id, r.partner_id, r.tran_date, r.memo, r.net_amount, r.gross_sales
),
months AS (
  SELECT partner_id, strftime(tran_date, '%Y-%m') AS purchase_month, strftime(arrived, '%Y-%m') AS arrival_month,
         count(*) AS new_lines, coalesce(sum(net_amount), 0) AS new_amount
  FROM firsts GROUP BY ALL
)
SELECT m.*, (SELECT sum(e.new_amount) FROM months e WHERE e.partner_id = m.partner_id
             AND e.purchase_month = m.purchase_month AND e.arrival_month <= m.arrival_month) AS total_to_date
FROM months m
