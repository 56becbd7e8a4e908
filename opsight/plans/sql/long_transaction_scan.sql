WITH placed AS (
    SELECT *,
        last_value(at_offset IGNORE NULLS) OVER file AS last_offset,
        lead(at_offset) OVER file AS next_offset
    FROM {{binlog_line_fields}}
    WINDOW file AS (PARTITION BY instance_id, file_name ORDER BY line_no)
), closed AS (
    SELECT instance_id, file_name, line_no AS begin_line, last_offset AS start_pos,
        lead(line_no) OVER file AS commit_line,
        lead(coalesce(next_offset, last_offset)) OVER file AS end_pos
    FROM placed
    WHERE line IN ('BEGIN', 'START TRANSACTION', 'COMMIT/*!*/;')
    WINDOW file AS (PARTITION BY instance_id, file_name ORDER BY line_no)
    QUALIFY line <> 'COMMIT/*!*/;' AND lead(line) OVER file = 'COMMIT/*!*/;'
)
SELECT
    instance_id, file_name, begin_line, start_pos, end_pos,
    arg_min(event_time, line_no) AS started_at,
    arg_max(event_time, line_no) AS ended_at,
    (epoch(ended_at) - epoch(started_at))::BIGINT AS runtime_secs
FROM closed JOIN placed USING (instance_id, file_name)
WHERE event_time IS NOT NULL AND line_no BETWEEN begin_line AND commit_line
GROUP BY instance_id, file_name, begin_line, start_pos, end_pos
HAVING runtime_secs >= 1
