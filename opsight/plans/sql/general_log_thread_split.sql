SELECT instance_id, file_name, line_no, thread_id,
    row_number() OVER (PARTITION BY instance_id, thread_id ORDER BY file_name, line_no)
        AS thread_line_no,
    line
FROM {{general_log_owned_lines}}
