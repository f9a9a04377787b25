SELECT row_id, source, error_type, severity, field, TIMESTAMP '@RUN_TS@' AS detected_at, 'open' AS status
FROM gold_ledger_rows
