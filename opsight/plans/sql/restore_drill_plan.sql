SELECT f.instance_id,
    (row_number() OVER (PARTITION BY f.instance_id ORDER BY b.level, b.start_no))::INT AS step_no,
    b.uuid, b.level
FROM {{backup_latest_valid}} f
JOIN {{successful_backups}} b ON f.uuid = if(b.level = 0, b.uuid, b.ref_full_backup)
WHERE f.restore_default AND b.level IN (0, 1) AND b.backup_tool = f.backup_tool
