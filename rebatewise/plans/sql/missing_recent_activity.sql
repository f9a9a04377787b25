SELECT a.affiliate_id, coalesce(a.affiliate_name, 'Unknown') AS affiliate_name,
       coalesce(a.unified_parent_id, a.affiliate_id) AS unified_parent_id,
       s.last_active_month,
       CAST((CAST(substr(l.latest_month, 1, 4) AS INTEGER) * 12 + CAST(substr(l.latest_month, 6, 2) AS INTEGER))
          - (CAST(substr(s.last_active_month, 1, 4) AS INTEGER) * 12 + CAST(substr(s.last_active_month, 6, 2) AS INTEGER)) AS INTEGER) AS months_since_last_activity,
       CASE WHEN s.last_active_month IS NULL THEN 'Never Active' ELSE 'Dormant' END AS activity_status,
       'Missing Recent Activity' AS status
FROM affiliate_g a
CROSS JOIN latest l
LEFT JOIN (SELECT affiliate_id, max(rebate_month) AS last_active_month FROM summary GROUP BY affiliate_id) s
  ON a.affiliate_id = s.affiliate_id
WHERE NOT EXISTS (SELECT 1 FROM summary x WHERE x.affiliate_id = a.affiliate_id AND x.rebate_month = l.latest_month)
