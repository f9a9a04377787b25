SELECT model, column_name, CAST(v AS BIGINT) AS violations, v = 0 AS passed FROM not_null_counts
