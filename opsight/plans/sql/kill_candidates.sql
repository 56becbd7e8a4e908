SELECT instance_id, trx_id, thread_id, sampled_at AS first_seen_at, runtime_secs, state, user_name,
    row_locks, count(DISTINCT sampled_at) OVER same AS sightings
FROM {{status_transaction_table}}
WHERE thread_id IS NOT NULL AND runtime_secs > 30
WINDOW same AS (PARTITION BY instance_id, trx_id, thread_id)
QUALIFY row_number() OVER (same ORDER BY sampled_at, block_no) = 1
