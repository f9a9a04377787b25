SELECT r.transaction_id, r.affiliate_id, r.partner_id, r.rebate_month, r.net_amount, r.batch_id,
       (o.affiliate_id IS NOT NULL) AS in_outlier_month,
       (r.bad_data_flag OR o.affiliate_id IS NOT NULL) AS bad_data_flag
FROM rebate_g r
LEFT JOIN (SELECT DISTINCT affiliate_id, rebate_month FROM outliers) o
  ON r.affiliate_id = o.affiliate_id AND r.rebate_month = o.rebate_month
