-- Values of coded columns outside their accepted lists, with counts.
SELECT column_name, value, CAST(count(*) AS BIGINT) AS row_count FROM (
    SELECT 'category' AS column_name, category AS value FROM pos_transactions
        WHERE category NOT IN ('dairy', 'yogurt', 'drinking_yogurt', 'juice', 'condensed_milk')
    UNION ALL
    SELECT 'region', region FROM pos_transactions WHERE region NOT IN ('HN', 'HCM', 'DN', 'CT', 'HP', 'BD')
    UNION ALL
    SELECT 'store_type', store_type FROM pos_transactions
        WHERE store_type NOT IN ('supermarket', 'convenience', 'wet_market', 'mini_mart')
) GROUP BY column_name, value
