SELECT
    instance_id, (row_number() OVER newest_first)::INTEGER AS list_position,
    uuid, start_time, level, backup_size, status
FROM backup_history
WINDOW newest_first AS (PARTITION BY instance_id ORDER BY start_time DESC, uuid DESC)
QUALIFY 0 = count(CASE WHEN level = 0 THEN end_time END)
    OVER (newest_first ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
