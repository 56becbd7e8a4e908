WITH files AS (
    SELECT instance_id, file_name, regexp_replace(file_name, '\.sql$', '') AS schema_name,
        arg_max(line, line_no) LIKE '-- Dump completed%' AS complete
    FROM tool_lines WHERE kind = 'dump' GROUP BY ALL
), loaded AS (
    SELECT instance_id, file_name, table_name, count(*) AS tuples
    FROM {{dump_row_load}} GROUP BY ALL
)
SELECT instance_id, file_name, table_name, schema_name,
    if(complete, coalesce(tuples, 0), NULL) AS new_rows,
    if(column_list IS NULL, 0, table_rows) AS old_rows,
    CASE
        WHEN new_rows IS NULL OR old_rows IS NULL THEN 'failed'
        WHEN column_list IS NULL THEN 'created'
        WHEN new_rows < old_rows THEN 'saved_old'
        ELSE 'replaced'
    END AS decision
FROM (SELECT DISTINCT instance_id, file_name, table_name FROM {{dump_definition_lines}})
JOIN files USING (instance_id, file_name)
LEFT JOIN loaded USING (instance_id, file_name, table_name)
LEFT JOIN catalog_tables USING (instance_id, schema_name, table_name)
