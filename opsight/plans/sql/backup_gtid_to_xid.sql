WITH targets AS (
    SELECT uuid, instance_id, max(numbers[3]) AS target_sequence
    FROM (
        SELECT uuid, instance_id, TRY_CAST(string_split(
            regexp_extract(item, '^[ \t\r\n]*(\d+-\d+-\d+)[ \t\r\n]*$', 1), '-'
        ) AS BIGINT[]) AS numbers
        FROM backup_history, unnest(string_split(gtid_binlog_pos, ',')) AS items(item)
        WHERE status = 0
    )
    WHERE list_count(numbers) = 3
    GROUP BY ALL
), gtids AS (
    SELECT instance_id, log_number, file_name, line_no,
        TRY_CAST(split_part(gtid, '-', 3) AS BIGINT) AS number,
        last_value(xid IGNORE NULLS)
            OVER (PARTITION BY instance_id, file_name ORDER BY line_no DESC)
            AS next_xid
    FROM {{binlog_line_fields}}
    QUALIFY number IS NOT NULL
), files AS (
    SELECT instance_id, log_number, file_name, arg_min(number, line_no) AS first_number
    FROM gtids GROUP BY ALL
), chosen AS (
    SELECT t.*, last(file_name ORDER BY log_number NULLS FIRST, file_name) AS chosen_file
    FROM targets t
    LEFT JOIN files f ON f.instance_id = t.instance_id AND first_number <= target_sequence
    GROUP BY ALL
)
SELECT uuid, c.instance_id, target_sequence,
    if(next_xid IS NULL, NULL, chosen_file) AS file_name, next_xid AS xid
FROM chosen c
LEFT JOIN gtids g
    ON g.instance_id = c.instance_id AND g.file_name = chosen_file AND number = target_sequence
QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY line_no) = 1
