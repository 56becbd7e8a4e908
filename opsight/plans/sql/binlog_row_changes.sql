WITH marked AS (
    SELECT *,
        regexp_matches(line, '^### (INSERT INTO|UPDATE|DELETE FROM) `[^`]+`\.`[^`]+`') AS starts,
        line IN ('BEGIN', 'START TRANSACTION', 'COMMIT/*!*/;', 'ROLLBACK/*!*/;') AS is_boundary
    FROM {{binlog_line_fields}}
), placed AS (
    SELECT *,
        max(line_no) FILTER (starts OR line NOT LIKE '###%') OVER so_far AS owner_line,
        max(line_no) FILTER (line IN ('### WHERE', '### SET')) OVER so_far AS image_line,
        arg_max(line, line_no) FILTER (line IN ('### WHERE', '### SET')) OVER so_far AS side,
        last_value(event_time IGNORE NULLS) OVER so_far AS last_time,
        arg_max_null(end_log_pos, line_no) FILTER (event_time IS NOT NULL) OVER so_far AS last_pos,
        min(line_no) FILTER (is_boundary) OVER onward AS boundary_line,
        regexp_extract(line, '(?s)=(.*)', 1) AS literal
    FROM marked
    WINDOW so_far AS (PARTITION BY instance_id, file_name ORDER BY line_no),
        onward AS (PARTITION BY instance_id, file_name ORDER BY line_no DESC)
), images AS (
    SELECT instance_id, file_name, owner_line AS line_no, side, coalesce(list(
        CASE
            WHEN regexp_full_match(literal, '(?s)''([^''\\]|\\.)*''') THEN array_to_string([
                CASE c WHEN '\n' THEN chr(10) WHEN '\t' THEN chr(9) WHEN '\r' THEN chr(13)
                ELSE c[-1] END
                FOR c IN regexp_extract_all(literal[2:-2], '(?s)\\?.')
            ] || [''], '')
            ELSE nullif(literal, 'NULL')
        END ORDER BY placed.line_no
    ) FILTER (regexp_matches(line, '^###   @\d+=')), []) AS decoded
    FROM placed
    WHERE image_line > owner_line
    GROUP BY instance_id, file_name, owner_line, side
)
SELECT
    c.instance_id, c.file_name, c.line_no,
    split_part(c.line, ' ', 2) AS operation,
    split_part(c.line, '`', 2) AS schema_name,
    split_part(c.line, '`', 4) AS table_name,
    b.decoded AS before_values,
    a.decoded AS after_values,
    fate.line IS NOT NULL AS "committed",
    fate.last_time AS commit_at,
    fate.last_pos AS commit_pos
FROM placed c
LEFT JOIN (FROM images WHERE side = '### WHERE') b USING (instance_id, file_name, line_no)
LEFT JOIN (FROM images WHERE side = '### SET') a USING (instance_id, file_name, line_no)
LEFT JOIN (FROM placed WHERE line = 'COMMIT/*!*/;') fate
    ON fate.instance_id = c.instance_id AND fate.file_name = c.file_name
    AND fate.line_no = c.boundary_line
WHERE c.starts
