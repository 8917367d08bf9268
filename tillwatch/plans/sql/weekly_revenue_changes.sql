-- Amounts are in hundredths; the volume part is rounded with whole numbers, halves away from zero.
WITH weekly AS (
    SELECT region, product_id, CAST(date_trunc('week', timestamp) AS DATE) AS week_start,
           sum(CAST(quantity AS HUGEINT)) AS units, CAST(sum(total_amount) * 100 AS HUGEINT) AS cents
    FROM pos_transactions
    WHERE transaction_id IS NOT NULL AND total_amount > 0 AND quantity > 0 AND timestamp IS NOT NULL
    GROUP BY ALL
), earlier AS (
    SELECT region, product_id, week_start + 7 AS week_start, units, cents FROM weekly
), parts AS (
    SELECT coalesce(n.region, o.region) AS region, coalesce(n.week_start, o.week_start) AS week_start, n.cents AS r1, o.cents AS r0,
           sign(n.units - o.units) * ((2 * abs(n.units - o.units) * o.cents + o.units) // (2 * o.units)) AS volume
    FROM weekly n
    FULL JOIN earlier o ON n.region IS NOT DISTINCT FROM o.region AND n.product_id = o.product_id AND n.week_start = o.week_start
)
SELECT region, week_start, sum(r1) / 100 AS revenue, sum(r0) / 100 AS previous_revenue, coalesce(sum(volume), 0) / 100 AS volume_effect,
       coalesce(sum(r1 - r0 - volume), 0) / 100 AS price_effect,
       coalesce(sum(CASE WHEN r0 IS NULL THEN r1 WHEN r1 IS NULL THEN -r0 END), 0) / 100 AS range_effect
FROM parts
GROUP BY region, week_start
HAVING count(r1) > 0 AND count(r0) > 0
