-- Failure counts of the documented but untested source rules.
WITH c AS (
    SELECT
        count(*) FILTER (WHERE NOT coalesce(total_amount = quantity * unit_price, TRUE)) AS amount_matches,
        count(*) FILTER (WHERE NOT coalesce(quantity BETWEEN 1 AND 5, TRUE)) AS quantity_range,
        count(*) FILTER (WHERE NOT coalesce(regexp_full_match(pos_id, 'POS_[0-9]{4}')
            AND TRY_CAST(substr(pos_id, 5) AS INTEGER) BETWEEN 1 AND 1000, TRUE)) AS pos_id_range,
        count(*) FILTER (WHERE NOT coalesce(regexp_full_match(product_id, 'SKU_[0-9]{3}')
            AND TRY_CAST(substr(product_id, 5) AS INTEGER) BETWEEN 1 AND 12, TRUE)) AS product_id_range
    FROM pos_transactions
)
SELECT rule, CAST(failures AS BIGINT) AS failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM c UNPIVOT (failures FOR rule IN (amount_matches, quantity_range, pos_id_range, product_id_range))
