WITH matched AS (
    SELECT *, regexp_extract(
        line,
        '(?s)^#(\d{6}) ([ \d]\d:\d\d:\d\d) server id (\d+)  end_log_pos (\d+) \t(.*)',
        ['day', 'clock', 'server', 'ends', 'label']
    ) AS header
    FROM (SELECT DISTINCT * FROM binlog_lines)
)
SELECT
    instance_id, file_name, line_no, line,
    TRY_CAST(regexp_extract(file_name, '\.(\d+)$', 1) AS BIGINT) AS log_number,
    TRY_CAST(regexp_extract(line, '^# at (\d+)$', 1) AS BIGINT) AS at_offset,
    timezone('UTC', try_strptime(
        '20' || header.day || ' ' || replace(header.clock, ' ', '0'), '%Y%m%d %H:%M:%S'
    )) AS event_time,
    if(event_time IS NULL, NULL, header.server) AS server_id,
    if(event_time IS NULL, NULL, TRY_CAST(header.ends AS BIGINT)) AS end_log_pos,
    if(event_time IS NULL, NULL, header.label) AS label,
    regexp_extract(label, '^[A-Za-z_]*') AS kind,
    nullif(regexp_extract(label, '^Table_map: `([^`]+)`\.`([^`]+)`', 1), '') AS schema_name,
    nullif(regexp_extract(label, '^Table_map: `([^`]+)`\.`([^`]+)`', 2), '') AS table_name,
    TRY_CAST(regexp_extract(label, '^Xid = (\d+)', 1) AS BIGINT) AS xid,
    nullif(regexp_extract(label, '^GTID (\d+-\d+-\d+)', 1), '') AS gtid
FROM matched
