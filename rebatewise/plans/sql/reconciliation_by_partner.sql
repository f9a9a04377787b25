SELECT partner_id, rebate_month, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(gap_amount) AS BIGINT) AS reconciled_lines,
       CAST(coalesce(sum(CASE WHEN gap_amount IS NOT NULL THEN expected_amount END), 0) AS DECIMAL(38,8)) AS expected_total,
       CAST(coalesce(sum(CASE WHEN gap_amount IS NOT NULL THEN actual_amount END), 0) AS DECIMAL(38,8)) AS actual_total,
       CAST(coalesce(sum(gap_amount), 0) AS DECIMAL(38,8)) AS gap_total,
       CAST(count(CASE WHEN gap_amount IS NOT NULL AND abs(gap_amount) > 0.01 THEN 1 END) AS BIGINT) AS mismatched_lines
FROM reconciliation WHERE partner_id IS NOT NULL AND rebate_month IS NOT NULL
GROUP BY partner_id, rebate_month
