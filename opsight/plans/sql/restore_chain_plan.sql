WITH good AS {{successful_backups}}, targets AS (
    FROM {{restore_point_by_time}} UNION ALL BY NAME FROM {{restore_point_by_position}}
), valid AS (
    SELECT r.*, f.uuid AS full_uuid, f.backup_tool AS tool, named.level AS named_level,
        named.start_no AS named_no, if(piece.level = 3, piece.start_no, NULL) AS last_log_no
    FROM {{restore_requests}} r
    LEFT JOIN targets USING (instance_id, request_no)
    LEFT JOIN good piece ON piece.uuid = piece_uuid
    JOIN good named ON named.uuid = r.backup_id
    JOIN good f ON f.uuid = if(named.level = 1, named.ref_full_backup, named.uuid)
    WHERE f.level = 0 AND f.instance_id = r.instance_id AND (point IS NULL OR outcome = 'found')
), copies AS (
    SELECT v.instance_id, request_no, b.uuid, b.level, b.start_no, b.file_number
    FROM valid v JOIN good b ON full_uuid = if(b.level = 0, b.uuid, b.ref_full_backup)
    WHERE b.level IN (0, 1) AND b.backup_tool = tool
    QUALIFY bool_and(CASE
        WHEN b.level = 0 THEN true
        WHEN point IS NULL THEN named_level = 0 OR b.start_no <= named_no
        WHEN requested_at IS NOT NULL THEN b.binlog_last_ts <= requested_at
        ELSE b.reached <= place
    END IS TRUE) OVER (PARTITION BY v.instance_id, request_no ORDER BY b.level, b.start_no)
), logs AS (
    SELECT v.instance_id, request_no, b.uuid, b.level, b.start_no
    FROM valid v
    JOIN (
        SELECT instance_id, request_no, last(file_number ORDER BY level, start_no) AS resume_at
        FROM copies GROUP BY ALL
    ) USING (instance_id, request_no)
    JOIN good b ON b.ref_full_backup = full_uuid
    WHERE b.level = 3 AND b.start_no <= last_log_no AND b.last_number >= resume_at
)
SELECT instance_id, request_no,
    (row_number() OVER (PARTITION BY instance_id, request_no ORDER BY level, start_no))::INT
        AS step_no,
    uuid, level
FROM (FROM copies UNION ALL BY NAME FROM logs)
