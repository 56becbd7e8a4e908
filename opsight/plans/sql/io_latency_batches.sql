WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY instance_id, device ORDER BY issued_at) AS request_no
    FROM (SELECT DISTINCT * FROM io_probes WHERE elapsed_us IS NOT NULL)
)
SELECT
    instance_id, device,
    (request_no + 99) // 100 AS batch_no,
    min(issued_at) AS started_at,
    count(*) AS requests,
    sum(elapsed_us)::BIGINT AS total_us,
    1e6 * requests / nullif(total_us, 0) AS iops,
    1e6 * sum(size_bytes) / nullif(total_us, 0) AS bytes_per_sec,
    min(elapsed_us) AS min_us,
    avg(elapsed_us) AS avg_us,
    max(elapsed_us) AS max_us,
    stddev_pop(elapsed_us) AS stddev_us
FROM numbered
GROUP BY instance_id, device, batch_no
