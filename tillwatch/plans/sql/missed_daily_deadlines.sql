-- DAG days of November 2026 without a successful run finished before 06:00 UTC of the next day.
WITH runs AS (SELECT DISTINCT * FROM dag_runs),
pairs AS (SELECT DISTINCT deployment, dag_id FROM runs),
days AS (SELECT CAST(d AS DATE) AS run_date FROM range(DATE '2026-11-01', DATE '2026-12-01', INTERVAL 1 DAY) t(d)),
ok AS (
    SELECT deployment, dag_id, CAST(logical_date AT TIME ZONE 'UTC' AS DATE) AS run_date,
        min(finished_at) AS first_success_at,
        count(*) FILTER (WHERE finished_at IS NOT NULL AND (finished_at AT TIME ZONE 'UTC')
            < CAST(CAST(logical_date AT TIME ZONE 'UTC' AS DATE) + 1 AS TIMESTAMP) + INTERVAL 6 HOUR) AS met
    FROM runs WHERE state = 'success' GROUP BY ALL
)
SELECT p.deployment, p.dag_id, d.run_date, ok.first_success_at
FROM pairs p CROSS JOIN days d
LEFT JOIN ok ON ok.deployment = p.deployment AND ok.dag_id = p.dag_id AND ok.run_date = d.run_date
WHERE coalesce(ok.met, 0) = 0
