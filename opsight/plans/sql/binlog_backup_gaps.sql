WITH ranges AS (
    SELECT
        instance_id, uuid, start_time,
        TRY_CAST(regexp_extract(binlog_first, '\.([0-9]+)$', 1) AS BIGINT) AS low,
        TRY_CAST(regexp_extract(binlog_last, '\.([0-9]+)$', 1) AS BIGINT) AS high
    FROM backup_history
    WHERE status = 0 AND level = 3 AND low <= high
),
reached AS (
    SELECT *, max(high) OVER (
        PARTITION BY instance_id ORDER BY low, start_time, uuid
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS covered
    FROM ranges
)
SELECT
    instance_id, covered + 1 AS first_missing, low - 1 AS last_missing,
    low - covered - 1 AS missing_files, uuid AS next_uuid
FROM reached
WHERE low - 1 > covered
