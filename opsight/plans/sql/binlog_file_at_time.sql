WITH starts AS (
    SELECT instance_id, file_name, log_number, arg_min(event_time, line_no) AS file_start
    FROM {{binlog_line_fields}}
    WHERE label LIKE 'Start: binlog%'
    GROUP BY ALL
), walked AS (
    SELECT *, row_number() OVER log_order AS file_no, max(file_start) OVER log_order AS latest_start
    FROM starts
    WINDOW log_order AS (PARTITION BY instance_id ORDER BY log_number NULLS FIRST, file_name)
)
SELECT r.instance_id, request_no, requested_at,
    arg_max(file_name, file_no) AS file_name,
    arg_max(file_start, file_no) AS file_start,
    count(file_no) AS files_passed
FROM {{restore_requests}} r
LEFT JOIN walked w ON w.instance_id = r.instance_id AND latest_start <= requested_at
WHERE requested_at IS NOT NULL
GROUP BY r.instance_id, request_no, requested_at
