SELECT CAST(coalesce(sum(rebate_amount), 0) AS DECIMAL(38,2)) AS total_payout FROM payouts
