-- Product mart: exact half-up mean price and share of the day's revenue; rank ties by id then name.
WITH stg AS (
    SELECT product_id, product_name, category AS product_category, quantity, unit_price,
        total_amount, region, store_type, pos_id,
        CAST(("timestamp" AT TIME ZONE 'UTC') AS DATE) AS transaction_date
    FROM pos_transactions
    WHERE transaction_id IS NOT NULL AND total_amount > 0 AND quantity > 0
), g AS (
    SELECT transaction_date, product_id, product_name, product_category,
        count(*) AS n, sum(quantity) AS units, sum(total_amount) AS revenue,
        sum(CAST(total_amount * 100 AS HUGEINT)) AS cents,
        sum(CAST(unit_price * 100 AS HUGEINT)) AS price_cents, count(unit_price) AS price_n,
        count(DISTINCT region) AS regions, count(DISTINCT store_type) AS store_types,
        count(DISTINCT pos_id) AS terminals
    FROM stg GROUP BY ALL
), d AS (
    SELECT *, sum(cents) OVER (PARTITION BY transaction_date) AS day_cents FROM g
)
SELECT transaction_date, product_id, product_name, product_category,
    CAST(n AS BIGINT) AS total_transactions, CAST(units AS BIGINT) AS total_units_sold,
    CAST(revenue AS DECIMAL(25,2)) AS total_revenue,
    CASE WHEN price_n = 0 THEN NULL ELSE
    CAST(CAST((2 * price_cents * 10000 + price_n) // (2 * price_n) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(19,6)) END AS avg_unit_price,
    CAST(regions AS BIGINT) AS regions_sold_in, CAST(store_types AS BIGINT) AS store_types_sold_in,
    CAST(terminals AS BIGINT) AS unique_pos_terminals,
    CAST(row_number() OVER (PARTITION BY transaction_date, product_category
        ORDER BY revenue DESC, product_id ASC NULLS FIRST, product_name ASC NULLS FIRST) AS INTEGER) AS category_revenue_rank,
    CASE WHEN day_cents = 0 THEN NULL ELSE
    CAST(CAST((2 * cents * 100 * 100 + day_cents) // (2 * day_cents) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END AS daily_revenue_share_pct
FROM d
