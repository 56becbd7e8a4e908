WITH completed AS (
    SELECT DISTINCT * REPLACE (coalesce(volume_group, '(none)') AS volume_group)
    FROM io_probes
    WHERE elapsed_us IS NOT NULL
),
scoped AS (
    SELECT
        *, 'device' AS scope,
        dense_rank() OVER (volume ORDER BY device) || '/' || count(DISTINCT device) OVER volume
            AS stripe
    FROM completed
    WINDOW volume AS (PARTITION BY instance_id, volume_group)
    UNION ALL
    SELECT * REPLACE ('*' AS device), 'group', NULL FROM completed
    UNION ALL
    SELECT * REPLACE ('*' AS device, '*' AS volume_group), 'instance', NULL FROM completed
)
SELECT
    instance_id, scope, volume_group, device, stripe,
    count(*) AS requests,
    sum(elapsed_us)::BIGINT AS total_us,
    1e6 * requests / nullif(total_us, 0) AS iops,
    1e6 * sum(size_bytes) / nullif(total_us, 0) AS bytes_per_sec,
    min(elapsed_us) AS min_us,
    avg(elapsed_us) AS avg_us,
    max(elapsed_us) AS max_us,
    stddev_pop(elapsed_us) AS stddev_us
FROM scoped
GROUP BY instance_id, scope, volume_group, device, stripe
