SELECT r.instance_id, r.request_no,
    CASE
        WHEN list_count(place) < 2 THEN 'malformed'
        WHEN f.reached IS NULL THEN 'bad_backup'
        WHEN place < f.reached THEN 'too_early'
        WHEN p.uuid IS NOT NULL THEN 'found'
        ELSE 'not_available'
    END AS outcome,
    if(outcome = 'found', p.uuid, NULL) AS piece_uuid
FROM {{restore_requests}} r
LEFT JOIN {{successful_backups}} f
    ON f.instance_id = r.instance_id AND f.uuid = r.backup_id AND f.level = 0
LEFT JOIN {{successful_backups}} p ON p.ref_full_backup = f.uuid AND (
    (p.backup_tool = 'binlogs' AND p.last_number >= place[1])
    OR (p.level = 1 AND p.file_number >= place[1])
)
WHERE point IS NOT NULL AND requested_at IS NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY r.instance_id, r.request_no
    ORDER BY (p.backup_tool = 'binlogs' AND p.last_number >= place[1]) IS NOT TRUE, p.start_no
)
