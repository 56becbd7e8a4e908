SELECT
    r.instance_id, request_no, backup_id, uuid IS NOT NULL AS known, level, backup_tool,
    bulocation, datadir_size, binlog_last_ts,
    nullif(encryptor, '') <> 'cat' AS "encrypted",
    nullif(compressor, '') <> 'cat' AS compressed,
    'position ' || nullif(binlog_file, '') || ':' || nullif(binlog_position, '')
        || ', GTID ' || coalesce(nullif(gtid_binlog_pos, ''), 'N/A') AS replication_info
FROM {{restore_requests}} r
LEFT JOIN backup_history b ON b.instance_id = r.instance_id AND b.uuid = r.backup_id
