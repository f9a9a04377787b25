SELECT silent_total FROM (SELECT CAST(sum(CAST(is_silent_shop AS INTEGER)) AS BIGINT) AS silent_total FROM mart_summary) WHERE silent_total = 0
