WITH sizes AS (
    SELECT
        bytes,
        CASE WHEN bytes < 1024768 THEN 1 WHEN bytes <= 1073741824 THEN 2 ELSE 3 END AS magnitude,
        [1024, 1024768, 1073741824][magnitude] AS divisor,
        ((bytes::HUGEINT * 100 + divisor // 2) // divisor)::BIGINT * 0.01 || 'KMG'[magnitude]
            AS shown
    FROM (SELECT DISTINCT unnest([backup_size, datadir_size]) AS bytes FROM backup_history)
),
timed AS (
    SELECT *, (epoch_us(end_time) - epoch_us(start_time)) // 1000000 AS secs FROM backup_history
)
SELECT
    uuid, instance_id,
    row_number() OVER (PARTITION BY instance_id ORDER BY start_time DESC, uuid DESC)::INTEGER
        AS list_position,
    CASE level WHEN 0 THEN 'full' WHEN 1 THEN 'incr' WHEN 2 THEN 'dump' END AS level_name,
    CASE WHEN end_time >= start_time THEN
        printf('%d+%02d:%02d:%02d', secs // 86400, secs // 3600 % 24, secs // 60 % 60, secs % 60)
    END AS duration_text,
    CASE WHEN length(server_version) > 20
        THEN left(server_version, 17) || '..' || right(server_version, 1)
        ELSE server_version
    END AS version_text,
    (SELECT shown FROM sizes WHERE bytes = backup_size) AS size_text,
    (SELECT shown FROM sizes WHERE bytes = datadir_size) AS datadir_text,
    CASE
        WHEN status = 0 THEN 'succeeded'
        WHEN status IS NULL AND runtime_id = active_runtime_id THEN 'running'
        ELSE 'failed'
    END AS status_text,
    CASE WHEN level = 2 THEN dumplist END AS dump_info
FROM timed
LEFT JOIN instances USING (instance_id)
