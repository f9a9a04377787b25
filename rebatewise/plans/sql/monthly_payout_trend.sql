SELECT CAST(transaction_year AS VARCHAR) || '-' || lpad(CAST(transaction_month AS VARCHAR), 2, '0') AS period,
       CAST(sum(rebate_amount) AS DECIMAL(38,2)) AS monthly_rebate
FROM payouts GROUP BY transaction_year, transaction_month ORDER BY period NULLS LAST
