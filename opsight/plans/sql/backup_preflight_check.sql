WITH polled AS (
    SELECT
        instance_id,
        100 - arg_max(reading, sampled_at) FILTER (probe = 'disk') AS free_percent,
        max(heartbeat_at) FILTER (probe = 'replica') > TIMESTAMPTZ '2024-07-10 11:52:00+00' AS fresh
    FROM monitor_samples
    GROUP BY instance_id
),
fulls AS (
    SELECT
        instance_id,
        bool_or(backup_tool = 'mariabackup') AS for_incrementals,
        bool_or(backup_tool IN ('mariabackup', 'xtrabackup', 'mariaunpacked')) AS for_logs
    FROM backup_history
    WHERE status = 0 AND level = 0
    GROUP BY instance_id
)
SELECT
    instance_id, level, free_percent,
    CASE
        WHEN level = 1 AND for_incrementals IS NOT true THEN 'no_base'
        WHEN level = 3 AND for_logs IS NOT true THEN 'no_base'
        WHEN free_percent <= 0 THEN 'disk_full'
        WHEN level = 0 AND free_percent < 20 THEN 'low_disk'
        WHEN level <> 3 AND source_id IS NOT NULL AND fresh IS NOT true THEN 'stale_replica'
        ELSE 'ok'
    END AS verdict
FROM (SELECT instance_id, source_id, unnest([0, 1, 2, 3]) AS level FROM instances)
LEFT JOIN polled USING (instance_id)
LEFT JOIN fulls USING (instance_id)
