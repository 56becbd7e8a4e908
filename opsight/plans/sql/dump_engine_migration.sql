WITH judged AS (
    SELECT *, CASE
        WHEN regexp_matches(line, '^  `[^`]+` (var)?char\(\d+\)') AND type_length >= 128
            THEN if(len(key_uses) > 0, 'skipped', 'replaced')
        WHEN first_line IS NOT NULL
            AND regexp_extract(line, '^\) ENGINE=(\w+)', 1) NOT IN ('', 'InnoDB')
            THEN 'engine'
    END AS action
    FROM (SELECT DISTINCT * FROM tool_lines WHERE kind = 'dump')
    LEFT JOIN {{dump_definition_lines}} USING (instance_id, file_name, line_no, line)
    LEFT JOIN {{dump_schema_catalog}} USING (instance_id, file_name, line_no)
)
SELECT instance_id, file_name, line_no,
    CASE action
        WHEN 'replaced' THEN regexp_replace(
            line, '` (var)?char\(\d+\)', if(type_length < 256, '` tinytext', '` text')
        )
        WHEN 'engine' THEN regexp_replace(line, '=\w+', '=InnoDB')
        ELSE line
    END AS new_line,
    action
FROM judged
