WITH expired AS (
    SELECT uuid, row_number() OVER (PARTITION BY instance_id ORDER BY start_time, uuid) AS turn
    FROM backup_history
    LEFT JOIN instances USING (instance_id)
    WHERE level IN (0, 2, 3) AND start_time < TIMESTAMPTZ '2024-06-25 12:00:00+00'
        AND (runtime_id = active_runtime_id) IS NOT true
)
SELECT
    b.uuid, b.instance_id,
    CASE WHEN own.turn > 0 THEN 'expired' WHEN parent.turn > 0 THEN 'cascaded' ELSE 'kept' END
        AS "action",
    own.turn::INTEGER AS purge_order,
    CASE WHEN "action" = 'kept' THEN 0 ELSE coalesce(b.backup_size, 0) END AS freed_bytes
FROM backup_history AS b
LEFT JOIN expired AS own ON own.uuid = b.uuid
LEFT JOIN expired AS parent ON parent.uuid = b.ref_full_backup
