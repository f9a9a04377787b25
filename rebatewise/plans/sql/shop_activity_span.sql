SELECT affiliate_id, first_month, last_month, active_months,
       CAST(span AS INTEGER) AS span_months, CAST(span - active_months AS INTEGER) AS idle_months, total_rebate_amount
FROM (SELECT affiliate_id, min(rebate_month) AS first_month, max(rebate_month) AS last_month,
             CAST(count(*) AS BIGINT) AS active_months,
             (CAST(substr(max(rebate_month), 1, 4) AS INTEGER) * 12 + CAST(substr(max(rebate_month), 6, 2) AS INTEGER))
             - (CAST(substr(min(rebate_month), 1, 4) AS INTEGER) * 12 + CAST(substr(min(rebate_month), 6, 2) AS INTEGER)) + 1 AS span,
             CAST(sum(total_rebate_amount) AS DECIMAL(38,8)) AS total_rebate_amount
      FROM summary GROUP BY affiliate_id)
