-- Rows and revenue per raw region code, unfiltered.
SELECT region, CAST(count(*) AS BIGINT) AS transaction_count, CAST(sum(total_amount) AS DECIMAL(25,2)) AS revenue
FROM pos_transactions GROUP BY region
ORDER BY revenue DESC NULLS LAST, region ASC NULLS LAST
