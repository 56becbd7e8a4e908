WITH logs AS (
    SELECT DISTINCT
        *, substr(path, 6) AS file_name,
        TRY_CAST(regexp_extract(path, '^logs/[^/]*\.([0-9]+)$', 1) AS BIGINT) AS log_number
    FROM file_listings
    WHERE listed_on = DATE '2024-07-10' AND log_number IS NOT NULL
),
received AS (
    SELECT instance_id, arg_max_null(io_log.file, sampled_at) AS io_file
    FROM monitor_samples
    WHERE probe = 'replica'
    GROUP BY instance_id
),
needs AS (
    SELECT
        source_id AS instance_id,
        min(TRY_CAST(
            regexp_extract(coalesce(nullif(uploaded_log_file, ''), io_file), '\.([0-9]+)$', 1)
            AS BIGINT
        )) AS needed_number
    FROM instances
    LEFT JOIN received USING (instance_id)
    GROUP BY source_id
)
SELECT instance_id, file_name, log_number, size_bytes, needed_number
FROM logs
LEFT JOIN needs USING (instance_id)
WHERE content_type = 'binlog' AND modified_at < TIMESTAMPTZ '2024-07-10 11:00:00+00'
    AND (needed_number IS NULL OR log_number < needed_number)
