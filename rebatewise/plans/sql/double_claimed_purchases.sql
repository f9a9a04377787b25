SELECT a.affiliate_id, a.gross_sales, a.transaction_id, b.transaction_id AS other_transaction_id,
       min(abs(a.tran_date - b.tran_date)) AS days_apart, max(a.net_amount) AS rebate_amount,
       max(b.net_amount) AS other_rebate_amount,
       coalesce(bool_or(a.partner_id = b.partner_id), false) AS same_partner
FROM silver_rebate a JOIN silver_rebate b
  ON a.affiliate_id = b.affiliate_id AND a.gross_sales = b.gross_sales AND a.transaction_id < b.transaction_id
WHERE abs(a.tran_date - b.tran_date) <= 7 AND a.gross_sales > 0 AND a.net_amount > 0 AND b.net_amount > 0
GROUP BY ALL
