WITH found AS (
    SELECT *,
        [l FOR l IN lines IF regexp_matches(l, '\d row lock\(s\)')][1] AS counts,
        list_position(
            [regexp_matches(l, '^(MySQL|MariaDB) thread id \d+,.* query id \d') FOR l IN lines],
            true
        ) AS thread_at
    FROM {{status_blocks}}
), cut AS (
    SELECT *, lines[thread_at] AS thread, lines[thread_at + 1:] || ['---'] AS rest,
        regexp_extract(thread, ' query id \d+(.*)', 1).regexp_extract_all('[^ \t\r]+') AS words,
        CASE
            WHEN words[1] IN ('Waiting', 'closing') THEN 'SQL_thread'
            WHEN contains(words[1], '_rows_log_event') THEN 'SQL_thread'
            WHEN words[1] = 'thread' THEN 'system user'
            WHEN words[1] = 'event_scheduler' THEN words[1]
        END AS server_user
    FROM found
)
SELECT instance_id, sampled_at, block_no, trx_id, runtime_secs,
    CASE counts[1] WHEN 'L' THEN 'WAITING' WHEN 'R' THEN 'ROLLBACK' ELSE 'RUNNING' END AS state,
    coalesce(TRY_CAST(regexp_extract(counts, '(\d+) row lock\(s\)', 1) AS BIGINT), 0) AS row_locks,
    coalesce(TRY_CAST(regexp_extract(counts, 'undo log entries (\d+)', 1) AS BIGINT), 0)
        AS undo_entries,
    TRY_CAST(regexp_extract(thread, '\d+') AS BIGINT) AS thread_id,
    if(server_user IS NULL AND len(words) > 1, words[1], NULL) AS client_host,
    coalesce(server_user, words[2]) AS user_name,
    nullif(array_to_string(rest[:list_position(
        [regexp_matches(l, '^(---|Trx read view|TABLE LOCK |RECORD LOCKS )') FOR l IN rest], true
    ) - 1], chr(10)), '') AS query_text
FROM cut
