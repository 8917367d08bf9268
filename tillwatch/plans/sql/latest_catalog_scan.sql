-- Rows of each service's newest scan (greatest scanned_at, then greatest scan_id).
WITH latest AS (
    SELECT service, arg_max(scan_id, (scanned_at, scan_id)) AS scan_id FROM catalog_scans GROUP BY service
)
SELECT c.service, database_name, schema_name, table_name, table_type, column_name, ordinal, data_type,
    description, fk_ref, scanned_at
FROM catalog_scans c JOIN latest l ON c.service = l.service AND c.scan_id = l.scan_id
