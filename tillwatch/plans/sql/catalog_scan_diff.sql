-- Columns added, removed or changed between each service's two newest scans.
WITH scans AS (SELECT DISTINCT service, scan_id, scanned_at FROM catalog_scans),
ranked AS (
    SELECT service, scan_id, row_number() OVER (PARTITION BY service ORDER BY scanned_at DESC, scan_id DESC) AS rk
    FROM scans
),
two AS (SELECT service FROM ranked WHERE rk = 2),
new AS (SELECT c.* FROM catalog_scans c JOIN ranked r USING (service, scan_id) WHERE rk = 1 AND service IN (SELECT service FROM two)),
old AS (SELECT c.* FROM catalog_scans c JOIN ranked r USING (service, scan_id) WHERE rk = 2)
SELECT coalesce(n.service, o.service) AS service, coalesce(n.database_name, o.database_name) AS database_name,
    coalesce(n.schema_name, o.schema_name) AS schema_name, coalesce(n.table_name, o.table_name) AS table_name,
    coalesce(n.column_name, o.column_name) AS column_name,
    CASE WHEN o.service IS NULL THEN 'added' WHEN n.service IS NULL THEN 'removed' ELSE 'changed' END AS change,
    o.data_type AS old_data_type, n.data_type AS new_data_type, o.ordinal AS old_ordinal, n.ordinal AS new_ordinal,
    o.description AS old_description, n.description AS new_description
FROM old o FULL OUTER JOIN new n
    ON o.service = n.service AND o.database_name = n.database_name AND o.schema_name = n.schema_name
    AND o.table_name = n.table_name AND o.column_name = n.column_name
WHERE o.service IS NULL OR n.service IS NULL
    OR o.data_type IS DISTINCT FROM n.data_type OR o.ordinal IS DISTINCT FROM n.ordinal
    OR o.description IS DISTINCT FROM n.description
