WITH polls AS (
    SELECT run_id, sampled_at, trunc(max(latency_secs))::BIGINT AS worst_latency
    FROM monitor_samples
    WHERE probe = 'latency' AND isfinite(latency_secs)
    GROUP BY run_id, sampled_at
),
compared AS (
    SELECT *, lag(worst_latency, 1, 0) OVER (PARTITION BY run_id ORDER BY sampled_at) AS earlier
    FROM polls
)
SELECT
    run_id, sampled_at, worst_latency,
    CASE WHEN worst_latency > 600 THEN 'paused' WHEN earlier > 600 THEN 'resumed' ELSE 'running' END
        AS event,
    CASE
        WHEN worst_latency > 600 AND earlier <= 600 THEN 'stop'
        WHEN worst_latency <= 600 AND earlier > 600 THEN 'continue'
    END AS signal
FROM compared
