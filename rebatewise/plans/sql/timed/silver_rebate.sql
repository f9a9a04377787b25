SELECT transaction_id, affiliate_id, partner_id, tran_date, memo, net_amount, gross_sales, batch_id, bad_data_flag,
       rebate_month, tran_month, TIMESTAMP '@RUN_TS@' AS load_timestamp
FROM silver_rebate
