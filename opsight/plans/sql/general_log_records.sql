WITH records AS (
    SELECT instance_id, file_name, header_line, thread_id, command, logged_at,
        string_agg(text, chr(10) ORDER BY line_no) AS argument
    FROM {{general_log_owned_lines}}
    GROUP BY ALL
), logins AS (
    SELECT *, regexp_extract(
        argument, '^([^ \t\r\n]+)@[^ \t\r\n]+ on ([^ \t\r\n]*)$', ['account', 'db']
    ) AS login
    FROM records
)
SELECT instance_id, file_name, header_line AS line_no, thread_id, command, logged_at, argument,
    nullif(arg_max(login.account, header_line) FILTER (command = 'Connect') OVER thread, '')
        AS user_name,
    nullif(arg_max(if(command = 'Connect', login.db, argument), header_line)
        FILTER (command IN ('Connect', 'Init DB')) OVER thread, '') AS schema_name
FROM logins
WINDOW thread AS (PARTITION BY instance_id, file_name, thread_id ORDER BY header_line)
