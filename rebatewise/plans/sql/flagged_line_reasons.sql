SELECT transaction_id, affiliate_id, partner_id, tran_date, memo, net_amount, min(batch_id) AS batch_id,
       list_filter([CASE WHEN bool_or(r_null_affiliate_id) THEN 'null_affiliate_id' END,
                    CASE WHEN bool_or(r_null_partner_id) THEN 'null_partner_id' END,
                    CASE WHEN bool_or(r_bad_date) THEN 'bad_date' END,
                    CASE WHEN bool_or(r_negative_amount) THEN 'negative_amount' END,
                    CASE WHEN bool_or(r_unrecognized_partner) THEN 'unrecognized_partner' END], lambda x: x IS NOT NULL) AS reasons
FROM rebate_lines WHERE bad_data_flag
GROUP BY transaction_id, affiliate_id, partner_id, tran_date, memo, net_amount, gross_sales, bad_data_flag
