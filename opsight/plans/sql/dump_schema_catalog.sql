WITH parts AS {{dump_definition_lines}}, defined AS (
    SELECT *, split_part(line, '`', 2) AS column_name,
        (row_number() OVER (PARTITION BY instance_id, file_name, first_line ORDER BY line_no))::INT
            AS ordinal
    FROM parts
    WHERE regexp_matches(line, '^  `[^`]+` ')
), keyed AS (
    SELECT *,
        CASE line[3] WHEN 'P' THEN 'PRIMARY:PRIMARY'
            WHEN 'U' THEN 'UNIQUE:' || split_part(line, '`', 2)
            ELSE 'INDEX:' || split_part(line, '`', 2) END AS label,
        regexp_extract(line, '\((`[^`]+`(\(\d+\))?,? ?)+\)').regexp_extract_all('`([^`]+)`', 1)
            AS used
    FROM parts
    WHERE regexp_matches(line, '^  (PRIMARY KEY|(UNIQUE )?KEY `[^`]+`) *\(')
)
SELECT d.instance_id, d.file_name, d.line_no, d.table_name, column_name, ordinal,
    regexp_extract(d.line, '^  `[^`]+` ([A-Za-z]*)', 1) AS data_type,
    TRY_CAST(regexp_extract(d.line, '^  `[^`]+` [A-Za-z]*\((\d+)', 1) AS BIGINT) AS type_length,
    coalesce(
        list(label || ':' || list_position(used, column_name) ORDER BY k.line_no)
            FILTER (label IS NOT NULL),
        []
    ) AS key_uses
FROM defined d
LEFT JOIN keyed k ON k.instance_id = d.instance_id AND k.file_name = d.file_name
    AND k.first_line = d.first_line AND list_contains(used, column_name)
GROUP BY ALL
