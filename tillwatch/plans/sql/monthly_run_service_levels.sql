WITH runs AS (
    SELECT DISTINCT ON (run_pk) *, CAST(logical_date AS DATE) AS run_date, epoch_us(finished_at) - epoch_us(started_at) AS lasted FROM dag_runs
), month AS (
    SELECT * FROM runs WHERE run_date BETWEEN DATE '2026-11-01' AND DATE '2026-11-30'
), dags AS (
    SELECT DISTINCT deployment, dag_id FROM runs
), missed AS (
    SELECT deployment, dag_id, CAST(day AS DATE) AS day
    FROM dags, generate_series(DATE '2026-11-01', DATE '2026-11-30', INTERVAL 1 DAY) AS days(day)
    WHERE NOT EXISTS (
        SELECT 1 FROM month m
        WHERE m.deployment = dags.deployment AND m.dag_id = dags.dag_id AND m.run_date = CAST(day AS DATE) AND m.state = 'success'
          AND m.finished_at < CAST(day AS DATE) + INTERVAL 30 HOUR)
), spells AS (
    SELECT a.deployment, a.dag_id, a.day, max(b.day - a.day + 1) AS days
    FROM missed a JOIN missed b ON a.deployment = b.deployment AND a.dag_id = b.dag_id AND b.day >= a.day
    WHERE (SELECT count(*) FROM missed c WHERE c.deployment = a.deployment AND c.dag_id = a.dag_id AND c.day BETWEEN a.day AND b.day) = b.day - a.day + 1
    GROUP BY ALL
)
SELECT deployment, dag_id,
       (SELECT count(*) FROM month m WHERE m.deployment = d.deployment AND m.dag_id = d.dag_id) AS runs,
       (SELECT count(*) FROM month m WHERE m.deployment = d.deployment AND m.dag_id = d.dag_id AND state = 'success') AS successful_runs,
       (SELECT count(*) FROM month m WHERE m.deployment = d.deployment AND m.dag_id = d.dag_id AND state IN ('failed', 'upstream_failed')) AS failed_runs,
       (SELECT avg(lasted) / 1e6 FROM month m WHERE m.deployment = d.deployment AND m.dag_id = d.dag_id AND state = 'success') AS mean_duration_seconds,
       (SELECT count(*) FROM month m WHERE m.deployment = d.deployment AND m.dag_id = d.dag_id AND state = 'success' AND lasted > 300000000) AS slow_runs,
       (SELECT count(*) FROM missed m WHERE m.deployment = d.deployment AND m.dag_id = d.dag_id) AS missed_days,
       coalesce((SELECT max(days) FROM spells s WHERE s.deployment = d.deployment AND s.dag_id = d.dag_id), 0) AS longest_miss_days
FROM dags d
