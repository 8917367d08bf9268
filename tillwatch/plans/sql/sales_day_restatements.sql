-- Builds run daily at 06:00; each row counts from the first build after it was loaded, at the earliest the day after the sale.
WITH rows AS (
    SELECT CAST(timestamp AS DATE) AS transaction_date, total_amount, insert_time
    FROM pos_transactions
    WHERE transaction_id IS NOT NULL AND total_amount > 0 AND quantity > 0 AND timestamp IS NOT NULL
), builds AS (
    SELECT unnest(generate_series(TIMESTAMPTZ '2026-10-01 06:00:00+00', TIMESTAMPTZ '2027-01-31 06:00:00+00', INTERVAL 1 DAY)) AS build_at
), first_build AS (
    SELECT r.transaction_date, r.total_amount, min(b.build_at) AS build_at
    FROM (SELECT *, row_number() OVER () AS n FROM rows) r
    JOIN builds b ON b.build_at > r.insert_time AND CAST(b.build_at AS DATE) > r.transaction_date
    GROUP BY r.n, r.transaction_date, r.total_amount
)
SELECT transaction_date, build_at, count(*) AS added_rows, sum(total_amount) AS added_revenue,
       sum(sum(total_amount)) OVER (PARTITION BY transaction_date ORDER BY build_at) AS published_revenue
FROM first_build
GROUP BY transaction_date, build_at
