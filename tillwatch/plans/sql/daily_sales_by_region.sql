-- Regional mart with exact half-up ratios computed in integer arithmetic.
WITH stg AS (
    SELECT
        category AS product_category, quantity, total_amount, region, store_type,
        CASE region
            WHEN 'HN' THEN 'Hà Nội' WHEN 'HCM' THEN 'TP. Hồ Chí Minh' WHEN 'DN' THEN 'Đà Nẵng'
            WHEN 'CT' THEN 'Cần Thơ' WHEN 'HP' THEN 'Hải Phòng' WHEN 'BD' THEN 'Bình Dương'
            ELSE 'Unknown' END AS region_name,
        CAST(("timestamp" AT TIME ZONE 'UTC') AS DATE) AS transaction_date,
        CASE WHEN total_amount >= 500000 THEN 'high_value'
             WHEN total_amount >= 100000 THEN 'medium_value'
             ELSE 'low_value' END AS transaction_tier
    FROM pos_transactions
    WHERE transaction_id IS NOT NULL AND total_amount > 0 AND quantity > 0
), g AS (
    SELECT transaction_date, region, region_name, product_category, store_type,
        count(*) AS n,
        sum(quantity) AS units,
        sum(total_amount) AS revenue,
        sum(CAST(total_amount * 100 AS HUGEINT)) AS cents,
        min(total_amount) AS min_v, max(total_amount) AS max_v,
        count(*) FILTER (WHERE transaction_tier = 'high_value') AS hi,
        count(*) FILTER (WHERE transaction_tier = 'medium_value') AS med,
        count(*) FILTER (WHERE transaction_tier = 'low_value') AS lo
    FROM stg GROUP BY ALL
)
SELECT transaction_date, region, region_name, product_category, store_type,
    CAST(n AS BIGINT) AS total_transactions,
    CAST(units AS BIGINT) AS total_units_sold,
    CAST(revenue AS DECIMAL(25,2)) AS total_revenue,
    CAST(CAST((2 * cents * 10000 + n) // (2 * n) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(19,6)) AS avg_transaction_value,
    min_v AS min_transaction_value, max_v AS max_transaction_value,
    CAST(hi AS BIGINT) AS high_value_transactions,
    CAST(med AS BIGINT) AS medium_value_transactions,
    CAST(lo AS BIGINT) AS low_value_transactions,
    CAST(CAST((2 * CAST(hi AS HUGEINT) * 100 * 100 + n) // (2 * n) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS high_value_pct,
    CASE WHEN units = 0 THEN NULL ELSE
    CAST(CAST((2 * cents * 100 + 100 * CAST(units AS HUGEINT)) // (2 * 100 * CAST(units AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END AS revenue_per_unit
FROM g
