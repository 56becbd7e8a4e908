WITH logs AS (
    SELECT DISTINCT
        *, substr(path, 6) AS file_name,
        TRY_CAST(regexp_extract(path, '^logs/[^/]*\.([0-9]+)$', 1) AS BIGINT) AS log_number
    FROM file_listings
    WHERE listed_on = DATE '2024-07-10' AND log_number IS NOT NULL
),
bases AS (
    SELECT DISTINCT ON (instance_id) instance_id, uuid AS base_uuid, binlog_file AS base_file
    FROM backup_history
    WHERE status = 0 AND level = 0 AND backup_tool IN ('mariabackup', 'xtrabackup', 'mariaunpacked')
    ORDER BY start_time DESC, uuid DESC
),
resumed AS (
    SELECT DISTINCT ON (instance_id) instance_id, nullif(binlog_file, '') AS open_file
    FROM backup_history
    WHERE status = 0 AND backup_tool IN ('binlogs', 'reset-binlogs')
    ORDER BY end_time DESC NULLS LAST, uuid DESC
),
sizes AS (
    SELECT instance_id, file_name, count(DISTINCT line_no) AS line_count
    FROM binlog_lines
    GROUP BY instance_id, file_name
)
SELECT
    instance_id, file_name, log_number,
    TRY_CAST(regexp_extract(coalesce(open_file, base_file), '\.([0-9]+)$', 1) AS BIGINT)
        AS start_number,
    base_uuid,
    coalesce(line_count, 0) AS saved_lines
FROM logs
JOIN bases USING (instance_id)
LEFT JOIN resumed USING (instance_id)
LEFT JOIN sizes USING (instance_id, file_name)
QUALIFY log_number >= start_number AND log_number < max(log_number) OVER (PARTITION BY instance_id)
