SELECT
    instance_id, device,
    time_bucket(INTERVAL 5 MINUTE, issued_at) AS window_start,
    count(*) AS requests,
    sum(elapsed_us)::BIGINT AS total_us,
    1e6 * requests / nullif(total_us, 0) AS iops,
    1e6 * sum(size_bytes) / nullif(total_us, 0) AS bytes_per_sec,
    min(elapsed_us) AS min_us,
    avg(elapsed_us) AS avg_us,
    max(elapsed_us) AS max_us,
    stddev_pop(elapsed_us) AS stddev_us
FROM (SELECT DISTINCT * FROM io_probes WHERE elapsed_us IS NOT NULL)
GROUP BY instance_id, device, window_start
