SELECT
    instance_id, schema_name, table_name,
    date_trunc('hour', commit_at) AS hour_start,
    count(*) FILTER (operation = 'INSERT') AS inserts,
    count(*) FILTER (operation = 'UPDATE') AS updates,
    count(*) FILTER (operation = 'DELETE') AS deletes,
    count(DISTINCT (file_name, commit_pos)) AS transactions,
    deletes > 0 AND bool_or(list_contains(
        [lower(t) FOR t IN tracked_tables], lower(schema_name || '.' || table_name)
    )) IS NOT TRUE AS untracked_deletes
FROM {{binlog_row_changes}} LEFT JOIN instances USING (instance_id)
WHERE commit_at IS NOT NULL
GROUP BY instance_id, schema_name, table_name, hour_start
