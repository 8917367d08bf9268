-- Staging model: valid rows, renamed columns, region name, UTC time parts, value tier.
SELECT
    transaction_id, pos_id, product_id, product_name,
    category AS product_category,
    quantity, unit_price, total_amount, region,
    CASE region
        WHEN 'HN' THEN 'Hà Nội' WHEN 'HCM' THEN 'TP. Hồ Chí Minh' WHEN 'DN' THEN 'Đà Nẵng'
        WHEN 'CT' THEN 'Cần Thơ' WHEN 'HP' THEN 'Hải Phòng' WHEN 'BD' THEN 'Bình Dương'
        ELSE 'Unknown' END AS region_name,
    store_type,
    "timestamp" AS transaction_at,
    CAST(("timestamp" AT TIME ZONE 'UTC') AS DATE) AS transaction_date,
    CAST(hour("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS transaction_hour,
    CAST(dayofweek("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS day_of_week,
    CASE WHEN total_amount >= 500000 THEN 'high_value'
         WHEN total_amount >= 100000 THEN 'medium_value'
         ELSE 'low_value' END AS transaction_tier
FROM pos_transactions
WHERE transaction_id IS NOT NULL AND total_amount > 0 AND quantity > 0
