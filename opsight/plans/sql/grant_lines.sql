WITH matched AS (
    SELECT DISTINCT *, regexp_extract(
        line,
        '(?s)^GRANT (.+?) ON (`[^`]*`|\*)\.(`[^`]*`|\*) '
            || 'TO (''[^'']*''|`[^`]*`)@(''[^'']*''|`[^`]*`)',
        ['rights', 'db', 'object', 'account', 'host']
    ) AS part
    FROM tool_lines
    WHERE kind = 'grants'
)
SELECT instance_id, file_name, line_no, line, part.rights AS rights,
    part.account[2:-2] AS user_name, part.host[2:-2] AS host,
    trim(part.db, '`') AS schema_name, trim(part.object, '`') AS table_name,
    replace(nullif(part.rights, 'ALL PRIVILEGES'), ' ', '') AS managed_rights
FROM matched
WHERE part.rights <> ''
