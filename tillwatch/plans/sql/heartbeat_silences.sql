-- Gaps of more than 90 s between scheduler heartbeats per exporter, 06:00–18:00 UTC on 2026-11-30.
WITH parsed AS (
    SELECT exporter, ts,
        regexp_extract(line, '^([^:|@\s]+):([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\|(c|g|ms)(?:\|@([0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?))?$', ['name', 'value', 'type', 'rate']) AS g
    FROM statsd_lines
), beats AS (
    SELECT DISTINCT exporter, ts FROM parsed
    WHERE g.name = 'airflow.scheduler_heartbeat' AND isfinite(TRY_CAST(g.value AS DOUBLE))
      AND (g.rate = '' OR (TRY_CAST(g.rate AS DOUBLE) > 0 AND TRY_CAST(g.rate AS DOUBLE) <= 1))
      AND ts >= TIMESTAMPTZ '2026-11-30 06:00:00+00' AND ts <= TIMESTAMPTZ '2026-11-30 18:00:00+00'
), edges AS (
    SELECT DISTINCT exporter, TIMESTAMPTZ '2026-11-30 06:00:00+00' AS ts FROM statsd_lines
    UNION SELECT DISTINCT exporter, TIMESTAMPTZ '2026-11-30 18:00:00+00' FROM statsd_lines
), pts AS (
    SELECT exporter, ts, lead(ts) OVER (PARTITION BY exporter ORDER BY ts) AS gap_end
    FROM (SELECT * FROM beats UNION SELECT * FROM edges)
)
SELECT exporter, ts AS gap_start, gap_end, epoch_us(gap_end - ts) / 1e6 AS gap_seconds
FROM pts WHERE gap_end IS NOT NULL AND epoch_us(gap_end - ts) > 90 * 1000000
