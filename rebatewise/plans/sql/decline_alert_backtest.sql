WITH months AS (
  SELECT m.rebate_month, min(n.rebate_month) AS next_month
  FROM (SELECT DISTINCT rebate_month FROM summary) m JOIN summary n ON n.rebate_month > m.rebate_month
  GROUP BY m.rebate_month
),
shops AS (
  SELECT m.rebate_month, m.next_month, s.affiliate_id,
         any_value(s.total_rebate_amount) < 0.30 * avg(e.total_rebate_amount) AS alerted,
         s.affiliate_id NOT IN (SELECT affiliate_id FROM summary x WHERE x.rebate_month = m.next_month) AS quiet
  FROM months m JOIN summary s ON s.rebate_month = m.rebate_month
  JOIN summary e ON e.affiliate_id = s.affiliate_id AND e.rebate_month < m.rebate_month
  GROUP BY m.rebate_month, m.next_month, s.affiliate_id
  HAVING sum(e.total_rebate_amount) > 0
)
SELECT rebate_month, next_month, count(affiliate_id) AS checked_shops,
       count(*) FILTER (WHERE alerted) AS alerted_shops,
       count(*) FILTER (WHERE alerted AND quiet) AS alerted_quiet,
       count(*) FILTER (WHERE NOT alerted AND quiet) AS other_quiet
FROM months LEFT JOIN shops USING (rebate_month, next_month)
GROUP BY rebate_month, next_month
