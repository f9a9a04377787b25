SELECT source, error_type, severity, CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT row_id) AS BIGINT) AS distinct_rows
FROM gold_ledger_rows GROUP BY source, error_type, severity
