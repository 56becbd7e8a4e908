SELECT r.instance_id, r.request_no,
    CASE
        WHEN f.moment IS NULL THEN 'bad_backup'
        WHEN requested_at < f.moment THEN 'too_early'
        WHEN requested_at = f.moment THEN 'found'
        WHEN coalesce(p.ref_full_backup, '') = '' THEN 'not_available'
        WHEN p.ref_full_backup = f.uuid THEN 'found'
        ELSE 'other_full'
    END AS outcome,
    if(outcome = 'found', if(requested_at = f.moment, f.uuid, p.uuid), NULL) AS piece_uuid,
    if(outcome = 'other_full', p.ref_full_backup, NULL) AS better_full
FROM {{restore_requests}} r
LEFT JOIN {{successful_backups}} f
    ON f.instance_id = r.instance_id AND f.uuid = r.backup_id AND f.level = 0
LEFT JOIN {{successful_backups}} p ON p.instance_id = r.instance_id AND (
    (p.level IN (0, 1) AND p.moment = requested_at)
    OR (p.level = 3 AND p.binlog_last_ts > requested_at)
)
WHERE requested_at IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY r.instance_id, r.request_no ORDER BY p.binlog_last_ts, p.start_no
)
