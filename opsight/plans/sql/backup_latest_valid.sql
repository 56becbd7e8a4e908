WITH succeeded AS (
    SELECT *, level = 0 AND backup_tool IN ('mariabackup', 'xtrabackup') AS restorable
    FROM backup_history
    WHERE status = 0
)
SELECT
    instance_id, level, backup_tool, uuid, bulocation, datadir_size, binlog_last_ts,
    nullif(encryptor, '') <> 'cat' AS "encrypted",
    nullif(compressor, '') <> 'cat' AS compressed,
    'position ' || nullif(binlog_file, '') || ':' || nullif(binlog_position, '')
        || ', GTID ' || coalesce(nullif(gtid_binlog_pos, ''), 'N/A') AS replication_info,
    restorable AND 1 = row_number() OVER (
        PARTITION BY instance_id, restorable ORDER BY start_time DESC, uuid DESC
    ) AS restore_default
FROM succeeded
QUALIFY 1 = row_number() OVER (
    PARTITION BY instance_id, level, backup_tool ORDER BY start_time DESC, uuid DESC
)
