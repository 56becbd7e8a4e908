-- Each line from a file's first record header on, with the fields of the header it belongs to.
WITH found AS (
    SELECT DISTINCT *, CASE
        WHEN regexp_matches(line[9:], '^ (Query|Connect|Quit|Init DB)') THEN 8
        WHEN regexp_matches(line[23:], '^ (Query|Connect|Quit|Init DB)') THEN 22
    END AS width
    FROM general_log_lines
)
SELECT instance_id, file_name, line_no, line,
    max(line_no) FILTER (width > 0) OVER file AS header_line,
    arg_max(('0' || regexp_extract(line[width - 5:width], '^ *(\d+) *$', 1))::BIGINT, line_no)
        OVER file AS thread_id,
    arg_max(regexp_extract(line[width + 2:], '^(Query|Connect|Quit|Init DB)'), line_no)
        OVER file AS command,
    last_value(if(width > 0, timezone('UTC', try_strptime(
        '20' || replace(regexp_extract(line, '^\d{6} [ \d]\d:\d\d:\d\d'), '  ', ' 0'),
        '%Y%m%d %H:%M:%S'
    )), NULL) IGNORE NULLS) OVER file AS logged_at,
    coalesce(regexp_replace(line[width + 2:], '^(Query|Connect|Quit|Init DB)\t?', ''), line) AS text
FROM found
WINDOW file AS (PARTITION BY instance_id, file_name ORDER BY line_no)
QUALIFY header_line IS NOT NULL
