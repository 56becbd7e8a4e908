WITH logs AS (
    SELECT instance_id, file_name AS logfile, list(line ORDER BY line_no DESC) AS tail
    FROM (SELECT DISTINCT * FROM tool_lines WHERE kind = 'backup_log')
    GROUP BY ALL
), judged AS (
    SELECT *,
        list_bool_or([contains(l, 'completed OK') FOR l IN tail[:5]]) AS ok,
        list_filter([
            regexp_extract(l, 'binlog position: filename ''[^'']*'', position ''\d+''')
            FOR l IN tail[:10]
        ], lambda found: found <> '')[1].string_split('''') AS coordinate,
        [l FOR l IN tail IF contains(l, ': completed OK')][1] AS last_success
    FROM logs
)
SELECT uuid, (NOT ok)::INT AS new_status, status IS DISTINCT FROM new_status AS changed,
    NOT ok AND contains(tail[1], 'BACKUP STAGE START: Lock wait timeout exceeded') AS lock_timeout,
    if(ok, coordinate[2], NULL) AS binlog_file,
    if(ok, coordinate[4], NULL) AS binlog_position,
    try_strptime('20' || regexp_extract(last_success, '^\d{6}'), '%Y%m%d')::DATE AS completed_on
FROM backup_history
JOIN judged USING (instance_id, logfile)
LEFT JOIN instances USING (instance_id)
WHERE level IN (0, 1) AND (status IS NULL AND runtime_id = active_runtime_id) IS NOT TRUE
