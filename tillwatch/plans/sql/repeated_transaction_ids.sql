-- Ids held by several rows; conflicting when the rows differ beyond insert_time.
SELECT transaction_id, CAST(count(*) AS BIGINT) AS row_count,
    count(DISTINCT (pos_id, product_id, product_name, category, quantity, unit_price, total_amount,
                    region, store_type, "timestamp")) > 1 AS conflicting
FROM pos_transactions WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(*) > 1
