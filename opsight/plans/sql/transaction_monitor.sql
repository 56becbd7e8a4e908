SELECT view_name, instance_id, sampled_at, block_no,
    (row_number() OVER (
        PARTITION BY view_name, instance_id, sampled_at ORDER BY runtime_secs DESC, block_no
    ))::INT AS list_position,
    trx_id, state,
    printf('%d:%02d:%02d', runtime_secs // 3600, runtime_secs // 60 % 60, runtime_secs % 60)
        AS runtime_text,
    if(row_locks < 1000000, nullif(row_locks, 0)::TEXT, (row_locks // 10000 * 0.01) || 'M')
        AS locks_text,
    if(undo_entries < 1000000, nullif(undo_entries, 0)::TEXT, (undo_entries // 10000 * 0.01) || 'M')
        AS undo_text,
    thread_id, user_name
FROM (
    SELECT *, unnest(['all', 'default', 'locking', 'waiting', 'user']) AS view_name
    FROM {{status_transaction_table}}
)
WHERE view_name = 'all' OR (runtime_secs > 0 AND CASE view_name
    WHEN 'locking' THEN row_locks > 0
    WHEN 'waiting' THEN state = 'WAITING'
    WHEN 'user' THEN coalesce(user_name, 'web_app') = 'web_app'
    ELSE true
END)
