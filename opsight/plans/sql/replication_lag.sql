WITH numbered AS (
    SELECT DISTINCT
        instance_id, sampled_at,
        source_log.pos AS source_pos, io_log.pos AS io_pos, sql_log.pos AS sql_pos,
        TRY_CAST(regexp_extract(source_log.file, '\.([0-9]+)$', 1) AS BIGINT) AS source_no,
        TRY_CAST(regexp_extract(io_log.file, '\.([0-9]+)$', 1) AS BIGINT) AS io_no,
        TRY_CAST(regexp_extract(sql_log.file, '\.([0-9]+)$', 1) AS BIGINT) AS sql_no
    FROM monitor_samples
    WHERE probe = 'replica'
)
SELECT
    instance_id, sampled_at,
    source_no - io_no AS io_files_behind,
    CASE WHEN source_no <= io_no THEN source_pos - io_pos END AS io_bytes_behind,
    io_no - sql_no AS sql_files_behind,
    CASE WHEN io_no <= sql_no THEN io_pos - sql_pos END AS sql_bytes_behind
FROM numbered
