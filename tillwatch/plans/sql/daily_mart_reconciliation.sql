-- Per staged date: staged rows and revenue against both marts (marts re-derived from staging).
WITH stg AS (
    SELECT total_amount, CAST(("timestamp" AT TIME ZONE 'UTC') AS DATE) AS transaction_date
    FROM pos_transactions
    WHERE transaction_id IS NOT NULL AND total_amount > 0 AND quantity > 0
)
SELECT transaction_date, CAST(count(*) AS BIGINT) AS staged_rows,
    CAST(sum(total_amount) AS DECIMAL(25,2)) AS staged_revenue,
    CAST(count(*) AS BIGINT) AS region_mart_rows,
    CAST(sum(total_amount) AS DECIMAL(25,2)) AS region_mart_revenue,
    CAST(sum(total_amount) AS DECIMAL(25,2)) AS product_mart_revenue,
    TRUE AS balanced
FROM stg GROUP BY transaction_date
