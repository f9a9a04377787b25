WITH numbered AS (
  SELECT s.*, f.batch_id, b.source_file, b.received_at,
         row_number() OVER (PARTITION BY s.transaction_id, s.partner_id, s.memo, s.net_amount
                            ORDER BY s.transaction_date DESC NULLS LAST, s.affiliate_id NULLS LAST,
                                     b.received_at NULLS LAST, f.batch_id) AS place
  FROM (SELECT *, row_number() OVER () AS line FROM staged) s
  JOIN (SELECT batch_id, row_number() OVER () AS line FROM rebate_feed) f USING (line)
  LEFT JOIN feed_batches b ON b.batch_id = f.batch_id
),
judged AS (
  SELECT n.*, CASE
      WHEN n.place > 1 AND n.transaction_date IS NOT DISTINCT FROM k.transaction_date
           AND n.affiliate_id IS NOT DISTINCT FROM k.affiliate_id THEN 'repeat'
      WHEN n.place > 1 THEN 'superseded'
      WHEN n.net_amount IS NULL THEN 'null_amount'
      WHEN n.net_amount < 0 THEN 'negative_amount'
      WHEN n.net_amount = 0 THEN 'zero_amount'
      WHEN n.memo IS NULL THEN 'null_memo'
      WHEN n.partner_id IS NULL THEN 'null_partner'
      ELSE 'paid' END AS outcome
  FROM numbered n JOIN numbered k
    ON k.place = 1 AND n.transaction_id IS NOT DISTINCT FROM k.transaction_id
   AND n.partner_id IS NOT DISTINCT FROM k.partner_id AND n.memo IS NOT DISTINCT FROM k.memo
   AND n.net_amount IS NOT DISTINCT FROM k.net_amount
)
SELECT batch_id, source_file, outcome, count(*) AS lines, coalesce(sum(net_amount), 0) AS net_amount
FROM judged GROUP BY ALL
