WITH placed AS (
    SELECT *,
        last_value(at_offset IGNORE NULLS) OVER file AS pos,
        lead(if(line LIKE '# %' AND at_offset IS NULL, line[3:], NULL)) OVER file AS next_comment
    FROM {{binlog_line_fields}}
    WINDOW file AS (PARTITION BY instance_id, file_name ORDER BY line_no)
)
SELECT
    instance_id, file_name, line_no, pos, end_log_pos, event_time, server_id, kind, schema_name,
    table_name, xid, gtid, if(kind = 'Rows_query', next_comment, NULL) AS statement_text
FROM placed
WHERE event_time IS NOT NULL
