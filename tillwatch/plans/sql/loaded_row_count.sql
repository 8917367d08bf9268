-- Rows in the raw sales table.
SELECT CAST(count(*) AS BIGINT) AS row_count FROM pos_transactions
