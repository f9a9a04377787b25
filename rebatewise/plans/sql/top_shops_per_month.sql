SELECT rebate_month, CAST(rank AS INTEGER) AS rank, affiliate_id, affiliate_name, total_rebate_amount
FROM (SELECT *, row_number() OVER (PARTITION BY rebate_month ORDER BY total_rebate_amount DESC, affiliate_id ASC) AS rank FROM summary)
WHERE rank <= 10
