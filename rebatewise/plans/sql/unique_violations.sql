SELECT model, column_name, value, CAST(occurrences AS BIGINT) AS occurrences FROM repeated
