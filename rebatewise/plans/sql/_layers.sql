-- Shared layer definitions for the DuckDB reference queries.
-- @EDGE@ stands for the edge-whitespace pattern and is filled in by the loader.
sp_lines AS (
  SELECT NULLIF(regexp_replace(regexp_replace(partner_id, '@EDGE@', '', 'g'), '\.0$', ''), '') AS partner_id,
         regexp_replace(partner_name, '@EDGE@', '', 'g') AS partner_name,
         regexp_replace(partner_type, '@EDGE@', '', 'g') AS partner_type,
         ingest_seq
  FROM partner_feed
),
silver_partner AS (
  SELECT partner_id, partner_name, partner_type, ingest_seq, partner_id IS NULL AS bad_data_flag
  FROM (SELECT *, row_number() OVER (PARTITION BY partner_id ORDER BY ingest_seq) AS rn FROM sp_lines)
  WHERE rn = 1
),
sa_lines AS (
  SELECT NULLIF(regexp_replace(regexp_replace(affiliate_id, '@EDGE@', '', 'g'), '\.0$', ''), '') AS affiliate_id,
         NULLIF(regexp_replace(affiliate_name, '@EDGE@', '', 'g'), '') AS affiliate_name,
         NULLIF(regexp_replace(regexp_replace(parent_id, '@EDGE@', '', 'g'), '\.0$', ''), '') AS parent_id,
         NULLIF(regexp_replace(state, '@EDGE@', '', 'g'), '') AS state,
         NULLIF(regexp_replace(program_tier_id_tier, '@EDGE@', '', 'g'), '') AS program_tier,
         ingest_seq
  FROM affiliate_feed
),
silver_affiliate AS (
  SELECT affiliate_id, affiliate_name, parent_id, state, program_tier, ingest_seq,
         affiliate_id IS NULL AS bad_data_flag,
         coalesce(parent_id, affiliate_id) AS unified_parent_id,
         lower(affiliate_name) AS normalized_name
  FROM (SELECT *, row_number() OVER (PARTITION BY affiliate_id ORDER BY ingest_seq) AS rn FROM sa_lines)
  WHERE rn = 1
),
valid_partner AS (
  SELECT DISTINCT partner_id FROM silver_partner WHERE partner_id IS NOT NULL
),
rl_text AS (
  SELECT NULLIF(regexp_replace(transaction_id, '@EDGE@', '', 'g'), '') AS transaction_id,
         NULLIF(regexp_replace(regexp_replace(affiliate_id, '@EDGE@', '', 'g'), '\.0$', ''), '') AS affiliate_id,
         NULLIF(regexp_replace(regexp_replace(partner_id, '@EDGE@', '', 'g'), '\.0$', ''), '') AS partner_id,
         NULLIF(regexp_replace(transaction_date, '@EDGE@', '', 'g'), '') AS date_text,
         NULLIF(regexp_replace(memo, '@EDGE@', '', 'g'), '') AS memo,
         TRY_CAST(regexp_replace(NULLIF(regexp_replace(net_amount, '@EDGE@', '', 'g'), ''), '[$,\s]', '', 'g') AS DECIMAL(28,8)) AS net_amount,
         TRY_CAST(regexp_replace(NULLIF(regexp_replace(gross_sales, '@EDGE@', '', 'g'), ''), '[$,\s]', '', 'g') AS DECIMAL(28,8)) AS gross_sales,
         batch_id,
         'rebate_' || substr(sha256(coalesce(
             NULLIF(concat_ws('|', NULLIF(regexp_replace(transaction_id, '@EDGE@', '', 'g'), ''),
                                   NULLIF(regexp_replace(partner_id, '@EDGE@', '', 'g'), ''),
                                   NULLIF(regexp_replace(memo, '@EDGE@', '', 'g'), ''),
                                   NULLIF(regexp_replace(net_amount, '@EDGE@', '', 'g'), '')), ''),
             NULLIF(concat_ws('|', NULLIF(regexp_replace(affiliate_id, '@EDGE@', '', 'g'), ''),
                                   NULLIF(regexp_replace(transaction_date, '@EDGE@', '', 'g'), '')), ''),
             '')), 1, 16) AS row_id
  FROM rebate_feed
),
rl_dated AS (
  SELECT *, CAST(coalesce(try_strptime(date_text, '%Y-%m-%d'),
                          try_strptime(date_text, '%Y-%m-%dT%H:%M:%S'),
                          try_strptime(date_text, '%m/%d/%Y')) AS DATE) AS tran_date
  FROM rl_text
),
rebate_rules AS (
  SELECT r.*,
         r.affiliate_id IS NULL AS r_null_affiliate_id,
         r.partner_id IS NULL AS r_null_partner_id,
         (r.date_text IS NOT NULL AND r.tran_date IS NULL) AS r_bad_date,
         coalesce(r.net_amount < 0, false) AS r_negative_amount,
         (r.partner_id IS NOT NULL AND v.partner_id IS NULL
          AND (SELECT count(*) FROM valid_partner) > 0) AS r_unrecognized_partner
  FROM rl_dated r LEFT JOIN valid_partner v ON r.partner_id = v.partner_id
),
rebate_lines AS (
  SELECT *, (r_null_affiliate_id OR r_null_partner_id OR r_bad_date OR r_negative_amount
             OR r_unrecognized_partner) AS bad_data_flag
  FROM rebate_rules
),
silver_rebate AS (
  SELECT transaction_id, affiliate_id, partner_id, tran_date, memo, net_amount, gross_sales,
         min(batch_id) AS batch_id, bad_data_flag,
         CAST(NULL AS VARCHAR) AS rebate_month, strftime(tran_date, '%Y-%m') AS tran_month
  FROM rebate_lines
  GROUP BY transaction_id, affiliate_id, partner_id, tran_date, memo, net_amount, gross_sales, bad_data_flag
),
rebate_g AS (
  SELECT transaction_id,
         TRY_CAST(round_even(TRY_CAST(affiliate_id AS DECIMAL(38,6)), 0) AS BIGINT) AS affiliate_id,
         TRY_CAST(round_even(TRY_CAST(partner_id AS DECIMAL(38,6)), 0) AS BIGINT) AS partner_id,
         tran_date, memo, net_amount, gross_sales,
         CASE WHEN (SELECT count(rebate_month) FROM silver_rebate) > 0 THEN rebate_month ELSE tran_month END AS rebate_month,
         coalesce(bad_data_flag, false) AS bad_data_flag,
         batch_id
  FROM silver_rebate
),
affiliate_g AS (
  SELECT TRY_CAST(round_even(TRY_CAST(affiliate_id AS DECIMAL(38,6)), 0) AS BIGINT) AS affiliate_id,
         affiliate_name,
         coalesce(TRY_CAST(round_even(TRY_CAST(parent_id AS DECIMAL(38,6)), 0) AS BIGINT),
                  TRY_CAST(round_even(TRY_CAST(affiliate_id AS DECIMAL(38,6)), 0) AS BIGINT)) AS unified_parent_id,
         state, program_tier, ingest_seq
  FROM silver_affiliate
),
affiliate_lookup AS (
  SELECT affiliate_id, affiliate_name, unified_parent_id, program_tier
  FROM (SELECT *, row_number() OVER (PARTITION BY affiliate_id ORDER BY ingest_seq) AS rn
        FROM affiliate_g WHERE affiliate_id IS NOT NULL)
  WHERE rn = 1
),
partner_lookup AS (
  SELECT pid AS partner_id, partner_name
  FROM (SELECT TRY_CAST(round_even(TRY_CAST(partner_id AS DECIMAL(38,6)), 0) AS BIGINT) AS pid,
               partner_name,
               row_number() OVER (PARTITION BY TRY_CAST(round_even(TRY_CAST(partner_id AS DECIMAL(38,6)), 0) AS BIGINT)
                                  ORDER BY ingest_seq) AS rn
        FROM silver_partner)
  WHERE rn = 1 AND pid IS NOT NULL
),
latest AS (
  SELECT max(rebate_month) AS latest_month FROM rebate_g
),
monthly AS (
  SELECT affiliate_id, rebate_month, count(*) AS tc, sum(net_amount) AS s, count(net_amount) AS n,
         count(DISTINCT partner_id) AS dp
  FROM rebate_g
  WHERE affiliate_id IS NOT NULL AND rebate_month IS NOT NULL
  GROUP BY affiliate_id, rebate_month
),
summary AS (
  SELECT m.affiliate_id,
         coalesce(l.unified_parent_id, m.affiliate_id) AS unified_parent_id,
         m.rebate_month,
         coalesce(l.affiliate_name, 'Unknown') AS affiliate_name,
         CAST(m.tc AS BIGINT) AS transaction_count,
         CAST(coalesce(m.s, 0) AS DECIMAL(38,8)) AS total_rebate_amount,
         CASE WHEN m.n > 0 THEN CAST(m.s AS DOUBLE) / m.n END AS avg_rebate_amount,
         CAST(m.dp AS BIGINT) AS distinct_partner_count
  FROM monthly m LEFT JOIN affiliate_lookup l ON m.affiliate_id = l.affiliate_id
),
quartiles AS (
  SELECT rebate_month,
         quantile_cont(CAST(total_rebate_amount AS DOUBLE), 0.25) AS q1,
         quantile_cont(CAST(total_rebate_amount AS DOUBLE), 0.75) AS q3
  FROM summary GROUP BY rebate_month HAVING count(*) >= 4
),
outliers AS (
  SELECT s.affiliate_id, s.rebate_month, s.total_rebate_amount, q.q1, q.q3
  FROM summary s JOIN quartiles q ON s.rebate_month = q.rebate_month
  WHERE CAST(s.total_rebate_amount AS DOUBLE) < q.q1 - 1.5 * (q.q3 - q.q1)
     OR CAST(s.total_rebate_amount AS DOUBLE) > q.q3 + 1.5 * (q.q3 - q.q1)
),
declines AS (
  SELECT affiliate_id, affiliate_name, latest_month,
         CAST(latest_amount AS DECIMAL(38,8)) AS latest_amount,
         CAST(sum_hist AS DOUBLE) / n_hist AS historical_avg,
         (CAST(sum_hist AS DOUBLE) / n_hist - CAST(latest_amount AS DOUBLE)) / (CAST(sum_hist AS DOUBLE) / n_hist) * 100 AS decline_pct,
         'Decline Alert' AS status
  FROM (
    SELECT s.affiliate_id, max(l.latest_month) AS latest_month,
           max(CASE WHEN s.rebate_month = l.latest_month THEN s.affiliate_name END) AS affiliate_name,
           sum(CASE WHEN s.rebate_month = l.latest_month THEN s.total_rebate_amount END) AS latest_amount,
           count(CASE WHEN s.rebate_month = l.latest_month THEN 1 END) AS n_latest,
           sum(CASE WHEN s.rebate_month < l.latest_month THEN s.total_rebate_amount END) AS sum_hist,
           count(CASE WHEN s.rebate_month < l.latest_month THEN 1 END) AS n_hist
    FROM summary s CROSS JOIN latest l
    GROUP BY s.affiliate_id
  )
  WHERE n_latest > 0 AND n_hist > 0 AND sum_hist > 0 AND latest_amount * n_hist < 0.30 * sum_hist
),
partner_months AS (
  SELECT partner_id, rebate_month, count(*) AS tc,
         CAST(coalesce(sum(net_amount), 0) AS DECIMAL(38,8)) AS total,
         count(DISTINCT affiliate_id) AS da
  FROM rebate_g WHERE partner_id IS NOT NULL AND rebate_month IS NOT NULL
  GROUP BY partner_id, rebate_month
),
feed_health AS (
  SELECT p.partner_id, coalesce(n.partner_name, 'Unknown') AS partner_name, p.rebate_month,
         CAST(p.tc AS BIGINT) AS transaction_count, p.total AS total_rebate_amount,
         CAST(p.da AS BIGINT) AS distinct_affiliate_count,
         CASE WHEN p.months > 1 THEN CAST(p.all_tc - p.tc AS DOUBLE) / (p.months - 1) END AS partner_hist_avg_transactions,
         (p.months <= 1 OR p.tc * (p.months - 1) * 5 >= 4 * (p.all_tc - p.tc)) AS is_complete_feed,
         CASE WHEN (p.months <= 1 OR p.tc * (p.months - 1) * 5 >= 4 * (p.all_tc - p.tc)) THEN 'Complete'
              ELSE 'Possible Partial Feed.' END AS feed_health_status
  FROM (SELECT *, sum(tc) OVER (PARTITION BY partner_id) AS all_tc,
               count(*) OVER (PARTITION BY partner_id) AS months
        FROM partner_months) p
  LEFT JOIN partner_lookup n ON p.partner_id = n.partner_id
),
reconciliation AS (
  SELECT r.affiliate_id, r.partner_id, r.rebate_month,
         CAST(r.gross_sales * rate AS DECIMAL(38,8)) AS expected_amount,
         r.net_amount AS actual_amount,
         CAST(CAST(r.gross_sales * rate AS DECIMAL(38,8)) - r.net_amount AS DECIMAL(38,8)) AS gap_amount
  FROM (
    SELECT r.*, CASE t.tier WHEN 1 THEN 0.05 WHEN 2 THEN 0.07 WHEN 3 THEN 0.10 WHEN 4 THEN 0.12
                            WHEN 5 THEN 0.15 ELSE 0.05 END AS rate
    FROM rebate_g r
    LEFT JOIN (SELECT affiliate_id,
                      CASE WHEN TRY_CAST(program_tier AS DECIMAL(38,6)) = floor(TRY_CAST(program_tier AS DECIMAL(38,6)))
                           THEN CAST(TRY_CAST(program_tier AS DECIMAL(38,6)) AS INTEGER) END AS tier
               FROM affiliate_lookup) t
      ON r.affiliate_id = t.affiliate_id
  ) r
),
staged AS (
  SELECT transaction_id, affiliate_id, partner_id,
         CAST(coalesce(try_strptime(regexp_replace(transaction_date, '@EDGE@', '', 'g'), '%Y-%m-%d'),
                       try_strptime(regexp_replace(transaction_date, '@EDGE@', '', 'g'), '%Y-%m-%dT%H:%M:%S'),
                       try_strptime(regexp_replace(transaction_date, '@EDGE@', '', 'g'), '%m/%d/%Y')) AS DATE) AS transaction_date,
         memo,
         TRY_CAST(regexp_replace(regexp_replace(net_amount, '@EDGE@', '', 'g'), '[$,\s]', '', 'g') AS DECIMAL(18,2)) AS net_amount
  FROM rebate_feed
),
affiliate_dim AS (
  SELECT affiliate_id, upper(regexp_replace(affiliate_name, '@EDGE@', '', 'g')) AS affiliate_name, parent_id,
         upper(regexp_replace(state, '@EDGE@', '', 'g')) AS state,
         upper(regexp_replace(program_tier_id_tier, '@EDGE@', '', 'g')) AS program_tier, ingest_seq
  FROM affiliate_feed
),
partner_dim AS (
  SELECT partner_id, upper(regexp_replace(partner_name, '@EDGE@', '', 'g')) AS partner_name,
         upper(regexp_replace(partner_type, '@EDGE@', '', 'g')) AS partner_type, ingest_seq
  FROM partner_feed
),
latest_lines AS (
  SELECT DISTINCT ON (transaction_id, partner_id, memo, net_amount) *
  FROM staged
  ORDER BY transaction_id, partner_id, memo, net_amount, transaction_date DESC NULLS LAST, affiliate_id ASC NULLS LAST
),
faults AS (
  SELECT *, list_filter([
      if(net_amount IS NULL, 'null_amount', NULL), if(net_amount < 0, 'negative_amount', NULL),
      if(net_amount = 0, 'zero_amount', NULL), if(memo IS NULL, 'null_memo', NULL),
      if(partner_id IS NULL, 'null_partner', NULL)], lambda x: x IS NOT NULL) AS found
  FROM latest_lines
),
classified AS (
  SELECT md5(ifnull(transaction_id, '') || '-' || ifnull(partner_id, '') || '-' || ifnull(memo, '')) AS unique_key,
         transaction_id, affiliate_id, partner_id, transaction_date,
         date_part('year', transaction_date)::INTEGER AS transaction_year,
         date_part('month', transaction_date)::INTEGER AS transaction_month,
         memo, net_amount, found[1] AS exception_type, len(found) > 0 AS is_exception
  FROM faults
),
payouts AS (
  SELECT unique_key AS rebate_payout_id, transaction_id, affiliate_id, partner_id, transaction_date,
         transaction_year, transaction_month, memo, net_amount AS rebate_amount
  FROM classified WHERE NOT is_exception
),
-- The summary from counts: a line stands once for each entry of its partner and of its shop.
partner_entries AS (
  SELECT partner_id, count(*) AS entries, max(partner_name) AS top_name FROM partner_dim GROUP BY partner_id
),
line_weights AS (
  SELECT affiliate_id, net_amount, exception_type AS fault, top_name, ifnull(entries, 1) AS w,
         ifnull(exception_type IN ('null_amount', 'negative_amount', 'zero_amount'), false) AS silent
  FROM classified LEFT JOIN partner_entries USING (partner_id)
),
shop_totals AS (
  SELECT affiliate_id, max(top_name) AS top_name, sum(w) AS n, sum(w) FILTER (fault IS NULL) AS clean,
         sum(w) FILTER (fault = 'zero_amount') AS zeros, sum(w) FILTER (fault = 'null_partner') AS orphans,
         sum(w * net_amount) FILTER (fault IS NULL) AS paid, sum(w) FILTER (silent) AS silent
  FROM line_weights GROUP BY affiliate_id
),
shop_entries AS (
  SELECT affiliate_id, affiliate_name, state, program_tier, count(*) AS entries FROM affiliate_dim GROUP BY ALL
),
mart_summary AS (
  SELECT s.affiliate_id, s.affiliate_name, s.state, s.program_tier, t.top_name AS partner_name,
         ifnull(entries * n, 0)::BIGINT AS total_transactions,
         ifnull(entries * clean, 0)::BIGINT AS clean_transactions,
         ifnull(entries * (n - ifnull(clean, 0)), 0)::BIGINT AS exception_count,
         ifnull(entries * zeros, 0)::BIGINT AS zero_amount_count,
         ifnull(entries * orphans, 0)::BIGINT AS null_partner_count,
         ifnull(entries * paid, 0)::DECIMAL(38,2) AS total_rebate_amount,
         ifnull(silent, 0) > 0 AS is_silent_shop, ifnull(silent = n, false) AS is_silent_shop_strict
  FROM shop_entries s LEFT JOIN shop_totals t USING (affiliate_id)
),
silver_ledger_rows AS (
  SELECT 'partner_' || substr(sha256(coalesce(NULLIF(regexp_replace(partner_id, '@EDGE@', '', 'g'), ''),
         NULLIF(concat_ws('|',
             NULLIF(regexp_replace(partner_name, '@EDGE@', '', 'g'), ''),
             NULLIF(regexp_replace(partner_type, '@EDGE@', '', 'g'), '')), ''), '')), 1, 16) AS row_id,
         'partner' AS source, 'null_partner_id' AS error_type, 'HIGH' AS severity, 'partner_id' AS field
  FROM partner_feed
  WHERE NULLIF(regexp_replace(regexp_replace(partner_id, '@EDGE@', '', 'g'), '\.0$', ''), '') IS NULL
  UNION ALL
  SELECT 'affiliate_' || substr(sha256(coalesce(NULLIF(concat_ws('|',
             NULLIF(regexp_replace(affiliate_id, '@EDGE@', '', 'g'), ''),
             NULLIF(regexp_replace(affiliate_name, '@EDGE@', '', 'g'), ''),
             NULLIF(regexp_replace(parent_id, '@EDGE@', '', 'g'), ''),
             NULLIF(regexp_replace(state, '@EDGE@', '', 'g'), ''),
             NULLIF(regexp_replace(program_tier_id_tier, '@EDGE@', '', 'g'), '')), ''), '')), 1, 16),
         'affiliate', 'null_affiliate_id', 'HIGH', 'affiliate_id'
  FROM affiliate_feed
  WHERE NULLIF(regexp_replace(regexp_replace(affiliate_id, '@EDGE@', '', 'g'), '\.0$', ''), '') IS NULL
  UNION ALL
  SELECT row_id, 'rebate', 'null_affiliate_id', 'HIGH', 'affiliate_id' FROM rebate_lines WHERE r_null_affiliate_id
  UNION ALL
  SELECT row_id, 'rebate', 'null_partner_id', 'HIGH', 'partner_id' FROM rebate_lines WHERE r_null_partner_id
  UNION ALL
  SELECT row_id, 'rebate', 'bad_date', 'HIGH', 'tran_date' FROM rebate_lines WHERE r_bad_date
  UNION ALL
  SELECT row_id, 'rebate', 'negative_amount', 'MEDIUM', 'net_amount' FROM rebate_lines WHERE r_negative_amount
  UNION ALL
  SELECT row_id, 'rebate', 'unrecognized_partner', 'MEDIUM', 'partner_id' FROM rebate_lines WHERE r_unrecognized_partner
),
gold_ledger_rows AS (
  SELECT * FROM silver_ledger_rows
  UNION ALL
  SELECT 'rebate_' || substr(sha256(CAST(affiliate_id AS VARCHAR) || '|' || rebate_month), 1, 16),
         'rebate', 'volume_outlier', 'MEDIUM', 'total_rebate_amount'
  FROM outliers
  UNION ALL
  SELECT 'affiliate_' || substr(sha256(concat_ws('|', a.affiliate_id, l.latest_month)), 1, 16),
         'affiliate', 'silent_shop', 'LOW', 'affiliate_id'
  FROM silver_affiliate a CROSS JOIN latest l
  WHERE l.latest_month IS NOT NULL
    AND (a.affiliate_id IS NULL OR a.affiliate_id NOT IN (
         SELECT affiliate_id FROM silver_rebate WHERE tran_month = l.latest_month AND affiliate_id IS NOT NULL))
),
not_null_counts AS (
  SELECT 'rebate_feed' AS model, 'transaction_id' AS column_name, count(*) FILTER (WHERE transaction_id IS NULL) AS v FROM rebate_feed
  UNION ALL SELECT 'affiliate_feed', 'affiliate_id', count(*) FILTER (WHERE affiliate_id IS NULL) FROM affiliate_feed
  UNION ALL SELECT 'partner_feed', 'partner_id', count(*) FILTER (WHERE partner_id IS NULL) FROM partner_feed
  UNION ALL SELECT 'staged_transactions', 'transaction_id', count(*) FILTER (WHERE transaction_id IS NULL) FROM staged
  UNION ALL SELECT 'staged_transactions', 'affiliate_id', count(*) FILTER (WHERE affiliate_id IS NULL) FROM staged
  UNION ALL SELECT 'staged_affiliates', 'affiliate_id', count(*) FILTER (WHERE affiliate_id IS NULL) FROM affiliate_feed
  UNION ALL SELECT 'staged_partners', 'partner_id', count(*) FILTER (WHERE partner_id IS NULL) FROM partner_feed
  UNION ALL SELECT 'classified_rebates', 'unique_key', count(*) FILTER (WHERE unique_key IS NULL) FROM classified
  UNION ALL SELECT 'affiliate_dimension', 'affiliate_id', count(*) FILTER (WHERE affiliate_id IS NULL) FROM affiliate_dim
  UNION ALL SELECT 'partner_dimension', 'partner_id', count(*) FILTER (WHERE partner_id IS NULL) FROM partner_dim
  UNION ALL SELECT 'partner_dimension_mart', 'partner_id', count(*) FILTER (WHERE partner_id IS NULL) FROM partner_dim
  UNION ALL SELECT 'payout_fact', 'rebate_payout_id', count(*) FILTER (WHERE rebate_payout_id IS NULL) FROM payouts
  UNION ALL SELECT 'payout_fact', 'partner_id', count(*) FILTER (WHERE partner_id IS NULL) FROM payouts
  UNION ALL SELECT 'payout_fact', 'affiliate_id', count(*) FILTER (WHERE affiliate_id IS NULL) FROM payouts
  UNION ALL SELECT 'affiliate_summary_mart', 'affiliate_id', count(*) FILTER (WHERE affiliate_id IS NULL) FROM mart_summary
),
repeated AS (
  SELECT 'staged_affiliates' AS model, 'affiliate_id' AS column_name, affiliate_id AS value, count(*) AS occurrences FROM affiliate_feed WHERE affiliate_id IS NOT NULL GROUP BY affiliate_id HAVING count(*) > 1
  UNION ALL SELECT 'staged_partners', 'partner_id', partner_id, count(*) FROM partner_feed WHERE partner_id IS NOT NULL GROUP BY partner_id HAVING count(*) > 1
  UNION ALL SELECT 'classified_rebates', 'unique_key', unique_key, count(*) FROM classified WHERE unique_key IS NOT NULL GROUP BY unique_key HAVING count(*) > 1
  UNION ALL SELECT 'affiliate_dimension', 'affiliate_id', affiliate_id, count(*) FROM affiliate_dim WHERE affiliate_id IS NOT NULL GROUP BY affiliate_id HAVING count(*) > 1
  UNION ALL SELECT 'partner_dimension', 'partner_id', partner_id, count(*) FROM partner_dim WHERE partner_id IS NOT NULL GROUP BY partner_id HAVING count(*) > 1
  UNION ALL SELECT 'partner_dimension_mart', 'partner_id', partner_id, count(*) FROM partner_dim WHERE partner_id IS NOT NULL GROUP BY partner_id HAVING count(*) > 1
  UNION ALL SELECT 'payout_fact', 'rebate_payout_id', rebate_payout_id, count(*) FROM payouts WHERE rebate_payout_id IS NOT NULL GROUP BY rebate_payout_id HAVING count(*) > 1
  UNION ALL SELECT 'affiliate_summary_mart', 'affiliate_id', affiliate_id, count(*) FROM mart_summary WHERE affiliate_id IS NOT NULL GROUP BY affiliate_id HAVING count(*) > 1
)
