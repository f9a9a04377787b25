SELECT unified_parent_id, rebate_month, CAST(count(*) AS BIGINT) AS active_shops,
       CAST(sum(transaction_count) AS BIGINT) AS transaction_count,
       CAST(sum(total_rebate_amount) AS DECIMAL(38,8)) AS total_rebate_amount
FROM summary GROUP BY unified_parent_id, rebate_month
