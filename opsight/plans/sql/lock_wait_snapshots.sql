SELECT instance_id, sampled_at, count(*) AS waiting, max(runtime_secs) AS longest_secs,
    longest_secs >= 10 AS by_time, waiting >= 5 AS by_count
FROM {{status_transaction_table}}
WHERE state = 'WAITING' AND runtime_secs > 0
GROUP BY instance_id, sampled_at
HAVING by_time OR by_count
