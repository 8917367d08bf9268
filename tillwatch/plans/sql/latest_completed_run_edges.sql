-- Input → output dataset edges of each job's latest completed run (latest eventTime, then runId).
WITH ev AS (
    SELECT payload,
        json_extract_string(payload, '$.eventType') AS event_type,
        TRY_CAST(json_extract_string(payload, '$.eventTime') AS TIMESTAMPTZ) AS event_time,
        json_extract_string(payload, '$.run.runId') AS run_id,
        json_extract_string(payload, '$.job.namespace') AS job_namespace,
        json_extract_string(payload, '$.job.name') AS job_name
    FROM run_events WHERE json_valid(payload)
), valid AS (
    SELECT * FROM ev
    WHERE event_type IS NOT NULL AND event_time IS NOT NULL AND run_id IS NOT NULL
      AND job_namespace IS NOT NULL AND job_name IS NOT NULL
), chosen AS (
    SELECT job_namespace, job_name, arg_max(run_id, (event_time, run_id)) AS run_id
    FROM valid WHERE event_type = 'COMPLETE' GROUP BY job_namespace, job_name
), ins AS (
    SELECT DISTINCT v.job_namespace, v.job_name, v.run_id,
        json_extract_string(d, '$.namespace') AS namespace, json_extract_string(d, '$.name') AS name
    FROM valid v JOIN chosen c USING (job_namespace, job_name, run_id),
        unnest(CAST(json_extract(v.payload, '$.inputs') AS JSON[])) AS t(d)
), outs AS (
    SELECT DISTINCT v.job_namespace, v.job_name, v.run_id,
        json_extract_string(d, '$.namespace') AS namespace, json_extract_string(d, '$.name') AS name
    FROM valid v JOIN chosen c USING (job_namespace, job_name, run_id),
        unnest(CAST(json_extract(v.payload, '$.outputs') AS JSON[])) AS t(d)
)
SELECT DISTINCT i.namespace AS src_namespace, i.name AS src_name, o.namespace AS dst_namespace, o.name AS dst_name,
    i.job_namespace, i.job_name
FROM ins i JOIN outs o USING (job_namespace, job_name, run_id)
WHERE i.namespace IS NOT NULL AND i.name IS NOT NULL AND o.namespace IS NOT NULL AND o.name IS NOT NULL
