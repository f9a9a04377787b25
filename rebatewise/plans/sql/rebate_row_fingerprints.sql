SELECT transaction_id, affiliate_id, partner_id, memo, net_amount, batch_id,
       'rebate_' || substr(sha256(coalesce(
           NULLIF(concat_ws('|', NULLIF(regexp_replace(transaction_id, '@EDGE@', '', 'g'), ''),
                                 NULLIF(regexp_replace(partner_id, '@EDGE@', '', 'g'), ''),
                                 NULLIF(regexp_replace(memo, '@EDGE@', '', 'g'), ''),
                                 NULLIF(regexp_replace(net_amount, '@EDGE@', '', 'g'), '')), ''),
           NULLIF(concat_ws('|', NULLIF(regexp_replace(affiliate_id, '@EDGE@', '', 'g'), ''),
                                 NULLIF(regexp_replace(transaction_date, '@EDGE@', '', 'g'), '')), ''),
           '')), 1, 16) AS row_id
FROM rebate_feed
