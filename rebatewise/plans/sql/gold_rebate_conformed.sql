SELECT transaction_id, affiliate_id, partner_id, tran_date, memo, net_amount, gross_sales, rebate_month, bad_data_flag FROM rebate_g
