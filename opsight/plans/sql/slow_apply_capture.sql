WITH lines AS (
    FROM {{binlog_line_fields}}
), arrivals AS (
    SELECT instance_id, run_id, sampled_at, sql_log, row_number() OVER series AS sample_no
    FROM (SELECT DISTINCT * FROM monitor_samples WHERE probe = 'apply')
    WHERE sql_running AND sql_log.file IS NOT NULL AND sql_log.pos IS NOT NULL
    WINDOW series AS (PARTITION BY instance_id, run_id ORDER BY sampled_at)
    QUALIFY sql_log IS DISTINCT FROM lag(sql_log) OVER series
), stays AS (
    SELECT instance_id, run_id, sampled_at AS started_at, sql_log.file AS file_name,
        sql_log.pos AS pos,
        lead(sample_no) OVER series - sample_no AS samples,
        (epoch_us(lead(sampled_at) OVER series) - epoch_us(sampled_at)) // 1000 AS duration_ms
    FROM arrivals
    WINDOW series AS (PARTITION BY instance_id, run_id ORDER BY sampled_at)
), spans AS (
    SELECT instance_id AS source_id, file_name, at_offset AS pos,
        min(line_no) AS first_line, min(next_commit) AS last_line
    FROM (
        SELECT *, min(line_no) FILTER (line = 'COMMIT/*!*/;') OVER (
            PARTITION BY instance_id, file_name ORDER BY line_no DESC
        ) AS next_commit
        FROM lines
    )
    GROUP BY ALL
)
SELECT s.*, (duration_ms * 10 // samples * 0.1)::DECIMAL(20, 1) AS avg_ms,
    string_agg(line, chr(10) ORDER BY line_no) AS captured_text
FROM stays s
LEFT JOIN instances i USING (instance_id)
LEFT JOIN spans USING (source_id, file_name, pos)
LEFT JOIN lines l ON l.instance_id = i.source_id AND l.file_name = s.file_name
    AND line_no BETWEEN first_line AND last_line
WHERE samples >= 2 AND duration_ms >= 25
GROUP BY ALL
