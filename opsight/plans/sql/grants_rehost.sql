SELECT DISTINCT instance_id, line_no,
    line.replace('''web_app''@''192.0.2.%''', '''web_app''@''203.0.113.%''')
        .replace('`web_app`@`192.0.2.%`', '`web_app`@`203.0.113.%`')
        || if(line LIKE '%;', '', ';') AS statement,
    instance_id IN (
        SELECT instance_id FROM {{grant_lines}}
        WHERE file_name = 'current.sql' AND user_name = 'web_app' AND host = '203.0.113.%'
    ) AS target_exists
FROM tool_lines
WHERE kind = 'grants' AND file_name = 'current.sql' AND line LIKE 'GRANT %'
    AND (contains(line, '''web_app''@''192.0.2.%''') OR contains(line, '`web_app`@`192.0.2.%`'))
