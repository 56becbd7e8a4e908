WITH targets AS (
    SELECT source_id AS instance_id, min(applied) AS target
    FROM (
        SELECT source_id,
            [TRY_CAST(regexp_extract(sql_log.file, '\.(\d+)$', 1) AS BIGINT), sql_log.pos]
                AS applied
        FROM {{latest_replica_samples}}
    )
    WHERE list_count(applied) = 2
    GROUP BY source_id
)
SELECT instance_id, booking_id, customer_id, venue_id, status, amount, note, created_at
FROM {{booking_versions}} JOIN targets USING (instance_id)
WHERE place <= target
QUALIFY stored AND step = max(step) OVER (PARTITION BY instance_id, booking_id)
