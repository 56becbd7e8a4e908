WITH steps AS (
    SELECT *, CASE
        WHEN regexp_matches(line, '(?is)^# DELETE FROM .*where ') THEN 1
        WHEN kind = 'Table_map' THEN -1
        ELSE 0
    END AS step
    FROM {{binlog_line_fields}} l
    SEMI JOIN file_listings f
        ON f.instance_id = l.instance_id AND f.path = 'logs/' || l.file_name
        AND f.listed_on = '2024-07-10' AND f.modified_at <= '2024-07-10 11:50:00+00'
    WHERE log_number IS NOT NULL
), summed AS (
    SELECT *,
        sum(step) OVER file AS balance,
        arg_max(regexp_extract(line, '(?is)where (.*)', 1), line_no) FILTER (step = 1) OVER file
            AS where_condition,
        last_value(to_timestamp(TRY_CAST(
            regexp_extract(line, '^SET TIMESTAMP=(\d{1,11})/\*!\*/;$', 1) AS BIGINT
        )) IGNORE NULLS) OVER file AS event_date
    FROM steps
    WINDOW file AS (PARTITION BY instance_id, file_name ORDER BY line_no)
), paired AS (
    FROM summed
    QUALIFY step = -1 AND 0 < balance + 1 - least(0, min(balance - step) OVER (
        PARTITION BY instance_id, file_name ORDER BY line_no
    ))
)
SELECT instance_id, file_name, line_no, event_date, schema_name, table_name, where_condition
FROM paired JOIN instances USING (instance_id, server_id)
WHERE list_contains([lower(t) FOR t IN tracked_tables], lower(schema_name || '.' || table_name))
