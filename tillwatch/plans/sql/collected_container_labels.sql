-- Kept containers and the labels derived from their names.
SELECT seq,
    regexp_replace(container_name, '^/', '') AS container,
    CASE WHEN starts_with(container_name, '/fmcg-') THEN 'project-a'
         WHEN starts_with(container_name, '/gov-') THEN 'project-b' END AS project,
    CASE WHEN starts_with(container_name, '/fmcg-') THEN substr(container_name, 7)
         WHEN starts_with(container_name, '/gov-') THEN substr(container_name, 6) END AS service,
    compose_project, compose_service
FROM raw_logs
WHERE contains(container_name, 'fmcg-clickhouse') OR contains(container_name, 'fmcg-kafka')
   OR contains(container_name, 'fmcg-postgres') OR contains(container_name, 'fmcg-trino')
   OR contains(container_name, 'fmcg-grafana') OR contains(container_name, 'fmcg-prometheus')
   OR contains(container_name, 'fmcg-kafka-connect') OR contains(container_name, 'fmcg-zookeeper')
   OR contains(container_name, 'gov-openmetadata-server') OR contains(container_name, 'gov-ingestion')
   OR contains(container_name, 'gov-airflow-webserver') OR contains(container_name, 'gov-airflow-scheduler')
   OR contains(container_name, 'gov-mysql') OR contains(container_name, 'gov-elasticsearch')
   OR contains(container_name, 'gov-prometheus') OR contains(container_name, 'gov-alertmanager')
   OR contains(container_name, 'gov-loki')
