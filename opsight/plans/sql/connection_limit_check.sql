WITH graded AS (
    SELECT DISTINCT
        instance_id, sampled_at, reading::HUGEINT AS used, ceiling_value::HUGEINT AS allowed,
        CASE
            WHEN used IS NULL OR allowed IS NULL OR allowed <= 0 THEN 3
            WHEN used >= allowed THEN 2
            WHEN used >= allowed * 80 // 100 THEN 1
            ELSE 0
        END AS exit_code
    FROM monitor_samples
    WHERE probe = 'connections'
)
SELECT
    instance_id, sampled_at,
    CASE WHEN exit_code < 3 THEN allowed * 80 // 100 END::BIGINT AS warn_at,
    CASE WHEN exit_code < 3 THEN used * 100 // allowed END::BIGINT AS percent_used,
    ['OK', 'WARNING', 'CRITICAL', 'UNKNOWN'][exit_code + 1] AS status,
    exit_code
FROM graded
