WITH fulls AS (
    SELECT *, start_time::DATE AS day, dayofweek(day) = 0 AND day >= DATE '2024-03-04' AS eligible
    FROM backup_history
    WHERE level = 0
),
tiers AS (
    SELECT
        uuid,
        CASE
            WHEN day >= DATE '2024-07-04' THEN 'daily'
            WHEN eligible AND day >= DATE '2024-06-05' THEN 'weekly'
            WHEN eligible AND 1 = row_number() OVER (
                PARTITION BY instance_id, eligible, date_trunc('month', day)
                ORDER BY start_time, uuid
            ) THEN 'monthly'
            ELSE 'none'
        END AS tier
    FROM fulls
)
SELECT
    b.uuid, b.instance_id, b.level, tier,
    (tier = 'none' OR b.level = 1 AND tier IN ('weekly', 'monthly')) IS true AS purged
FROM backup_history AS b
LEFT JOIN tiers ON tiers.uuid = CASE WHEN b.level = 0 THEN b.uuid ELSE b.ref_full_backup END
