-- Rows breaking the source table's key, not-null, length or check constraints, with sorted reasons.
WITH keyed AS (
    SELECT *, CASE WHEN transaction_id IS NULL THEN 0
                   ELSE count(*) OVER (PARTITION BY transaction_id) END AS id_rows
    FROM pos_transactions
), tagged AS (
    SELECT transaction_id, pos_id, insert_time, list_sort(list_filter([
        CASE WHEN transaction_id IS NULL THEN 'null:transaction_id' END,
        CASE WHEN pos_id IS NULL THEN 'null:pos_id' END,
        CASE WHEN product_id IS NULL THEN 'null:product_id' END,
        CASE WHEN product_name IS NULL THEN 'null:product_name' END,
        CASE WHEN category IS NULL THEN 'null:category' END,
        CASE WHEN quantity IS NULL THEN 'null:quantity' END,
        CASE WHEN unit_price IS NULL THEN 'null:unit_price' END,
        CASE WHEN total_amount IS NULL THEN 'null:total_amount' END,
        CASE WHEN region IS NULL THEN 'null:region' END,
        CASE WHEN store_type IS NULL THEN 'null:store_type' END,
        CASE WHEN "timestamp" IS NULL THEN 'null:timestamp' END,
        CASE WHEN id_rows > 1 THEN 'duplicate_key' END,
        CASE WHEN length(transaction_id) > 36 THEN 'too_long:transaction_id' END,
        CASE WHEN length(pos_id) > 10 THEN 'too_long:pos_id' END,
        CASE WHEN length(product_id) > 10 THEN 'too_long:product_id' END,
        CASE WHEN length(product_name) > 100 THEN 'too_long:product_name' END,
        CASE WHEN length(category) > 30 THEN 'too_long:category' END,
        CASE WHEN length(region) > 5 THEN 'too_long:region' END,
        CASE WHEN length(store_type) > 20 THEN 'too_long:store_type' END,
        CASE WHEN quantity <= 0 THEN 'check:quantity' END,
        CASE WHEN unit_price <= 0 THEN 'check:unit_price' END,
        CASE WHEN total_amount <= 0 THEN 'check:total_amount' END
    ], lambda x: x IS NOT NULL)) AS reasons
    FROM keyed
)
SELECT transaction_id, pos_id, insert_time, reasons FROM tagged WHERE len(reasons) > 0
