SELECT
    uuid, instance_id,
    row_number() OVER (
        PARTITION BY instance_id ORDER BY binlog_last_ts DESC NULLS LAST, start_time DESC, uuid DESC
    )::INTEGER AS list_position,
    level = 0 AS is_full,
    CASE WHEN level = 3 THEN '' ELSE binlog_file || ':' || binlog_position END AS position_text,
    string_split(binlog_first, '.')[-1] || '-' || string_split(binlog_last, '.')[-1] AS log_range,
    binlog_last_ts AS point_in_time,
    CASE
        WHEN status = 0 THEN 'succeeded'
        WHEN status IS NULL AND runtime_id = active_runtime_id THEN 'running'
        ELSE 'failed'
    END AS status_text
FROM backup_history
LEFT JOIN instances USING (instance_id)
