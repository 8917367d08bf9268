-- Source rows with zero amounts replaced by quantity times unit price.
SELECT transaction_id, pos_id, product_id, product_name, category, quantity, unit_price,
    CASE WHEN total_amount = 0 THEN CAST(quantity * unit_price AS DECIMAL(15,2)) ELSE total_amount END AS total_amount,
    region, store_type, "timestamp", insert_time
FROM pos_transactions
