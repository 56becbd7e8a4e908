SELECT
    i.instance_id,
    max(s.heartbeat_at) AS last_heartbeat,
    (epoch_us(TIMESTAMP '2024-07-10 12:00:00') - epoch_us(last_heartbeat)) // 1000000 AS delay_secs,
    coalesce(delay_secs >= 480, true) AS stale
FROM instances AS i
LEFT JOIN monitor_samples AS s ON s.instance_id = i.instance_id AND s.probe = 'replica'
WHERE i.source_id IS NOT NULL
GROUP BY i.instance_id
