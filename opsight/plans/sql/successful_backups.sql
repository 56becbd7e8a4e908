SELECT *,
    TRY_CAST(regexp_extract(binlog_file, '\.(\d+)$', 1) AS BIGINT) AS file_number,
    TRY_CAST(regexp_extract(binlog_last, '\.(\d+)$', 1) AS BIGINT) AS last_number,
    TRY_CAST(regexp_extract(binlog_position, '^\d+$') AS BIGINT) AS file_offset,
    if(file_number IS NULL OR file_offset IS NULL, NULL, [file_number, file_offset]) AS reached,
    binlog_last_ts + INTERVAL 1 SECOND AS moment,
    row_number() OVER (ORDER BY start_time, uuid) AS start_no
FROM backup_history
WHERE status = 0
