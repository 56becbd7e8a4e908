WITH polls AS (
    SELECT DISTINCT instance_id, run_id, sampled_at, reading, ceiling_value
    FROM monitor_samples
    WHERE probe = 'alter' AND reading >= 0 AND ceiling_value > 0
),
compared AS (
    SELECT *, lag(reading) OVER (PARTITION BY instance_id, run_id ORDER BY sampled_at) AS earlier
    FROM polls
)
SELECT
    instance_id, run_id, sampled_at,
    ((reading::HUGEINT * 10000 // ceiling_value)::DECIMAL(24, 0) * 0.01)::DECIMAL(24, 2)
        AS percent_done,
    reading - earlier AS rows_gained,
    CASE WHEN earlier > 0 AND reading > earlier AND ceiling_value > reading
        THEN ((ceiling_value - reading)::HUGEINT * 100 // rows_gained)::DECIMAL(24, 0) * 0.6
    END::DECIMAL(24, 2) AS eta_secs
FROM compared
