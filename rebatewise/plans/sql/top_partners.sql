SELECT CAST(row_number() OVER (ORDER BY total_payout DESC, partner_name ASC NULLS LAST) AS INTEGER) AS rank, partner_name, total_payout
FROM (SELECT p.partner_name, CAST(sum(f.rebate_amount) AS DECIMAL(38,2)) AS total_payout
      FROM payouts f JOIN partner_dim p ON f.partner_id = p.partner_id GROUP BY p.partner_name)
ORDER BY total_payout DESC, partner_name ASC NULLS LAST LIMIT 10
