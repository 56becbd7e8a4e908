WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY instance_id ORDER BY sampled_at) AS sample_no
    FROM (SELECT DISTINCT instance_id, sampled_at FROM status_dumps WHERE body <> '')
)
SELECT instance_id, sampled_at, block_no, sample_no, trx_id, runtime_secs,
    CASE WHEN runtime_secs >= 10 THEN 'RT_CRITICAL' WHEN runtime_secs >= 3 THEN 'RT_WARNING'
        ELSE 'OK' END AS runtime_level,
    row_locks,
    CASE WHEN row_locks >= 10000 THEN 'LOCK_CRITICAL' WHEN row_locks >= 1000 THEN 'LOCK_WARNING'
        WHEN row_locks > 0 THEN 'OK' END AS lock_level,
    user_name, query_text,
    nullif(array_to_string(
        [l FOR l IN lines IF regexp_matches(l, '^(TABLE LOCK|RECORD LOCKS) ')], chr(10)
    ), '') AS lock_info
FROM {{status_transaction_table}}
NATURAL JOIN {{status_blocks}}
JOIN numbered USING (instance_id, sampled_at)
WHERE NOT contains(query_text, 'show engine innodb status')
