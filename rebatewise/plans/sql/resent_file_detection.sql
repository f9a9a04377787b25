WITH lk AS (
  SELECT r.batch_id, b.received_at,
         md5(concat_ws('|', coalesce(r.transaction_id, '<n>'), coalesce(r.affiliate_id, '<n>'), coalesce(r.partner_id, '<n>'),
             coalesce(CAST(r.tran_date AS VARCHAR), '<n>'), coalesce(r.memo, '<n>'), coalesce(CAST(r.net_amount AS VARCHAR), '<n>'),
             coalesce(CAST(r.gross_sales AS VARCHAR), '<n>'), CAST(r.bad_data_flag AS VARCHAR))) AS k
  FROM rebate_lines r LEFT JOIN feed_batches b ON r.batch_id = b.batch_id),
first_seen AS (SELECT k, min(received_at) AS fr FROM lk GROUP BY k),
first_batch AS (SELECT lk.k, min(lk.batch_id) AS fb FROM lk JOIN first_seen f ON lk.k = f.k AND lk.received_at = f.fr GROUP BY lk.k),
per_file AS (
  SELECT lk.batch_id, count(*) AS lines,
         count(CASE WHEN lk.received_at > f.fr OR (lk.received_at = f.fr AND lk.batch_id > fb.fb) THEN 1 END) AS seen
  FROM lk JOIN first_seen f ON lk.k = f.k JOIN first_batch fb ON lk.k = fb.k GROUP BY lk.batch_id)
SELECT b.batch_id, b.partner_id, b.period_month, b.received_at,
       CAST(coalesce(p.lines, 0) AS BIGINT) AS lines, CAST(coalesce(p.seen, 0) AS BIGINT) AS seen_before,
       (coalesce(p.lines, 0) > 0 AND coalesce(p.seen, 0) = coalesce(p.lines, 0)) AS is_resend
FROM feed_batches b LEFT JOIN per_file p ON b.batch_id = p.batch_id
