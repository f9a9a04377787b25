SELECT transaction_id, partner_id, memo, CAST(count(*) AS BIGINT) AS occurrences FROM staged GROUP BY transaction_id, partner_id, memo HAVING count(*) > 1
