WITH lines AS (
    SELECT DISTINCT instance_id, file_name, line_no, line,
        regexp_extract(line, '^CREATE TABLE `([^`]+)`', 1) AS created
    FROM tool_lines
    WHERE kind = 'dump'
), definitions AS (
    SELECT instance_id, file_name, line_no AS first_line, created AS table_name,
        min(line_no) FILTER (line LIKE '%;') OVER onward AS last_line,
        lag(if(created = '', NULL, line_no) IGNORE NULLS) OVER onward AS next_start
    FROM lines
    WINDOW onward AS (PARTITION BY instance_id, file_name ORDER BY line_no DESC)
    QUALIFY created <> '' AND last_line < coalesce(next_start, last_line + 1)
)
SELECT instance_id, file_name, first_line, table_name, line_no, line
FROM definitions JOIN lines USING (instance_id, file_name)
WHERE line_no BETWEEN first_line AND last_line
