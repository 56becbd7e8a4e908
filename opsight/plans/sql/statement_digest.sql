WITH shaped AS (
    SELECT *, trim(argument
        .regexp_replace('(?s)''([^''\\]|\\.?)*''?', '?', 'g')
        .regexp_replace('= ?\d+(\.\d+)?', '= ?', 'g')
        .regexp_replace('[ \t\r\n]+', ' ', 'g'), ' ') AS fingerprint
    FROM {{general_log_records}}
    WHERE command = 'Query'
)
SELECT fingerprint, count(*) AS executions, count(DISTINCT instance_id) AS instance_count,
    min(logged_at) AS first_seen, max(logged_at) AS last_seen,
    fingerprint ILIKE 'select%' AS is_select
FROM shaped
GROUP BY fingerprint
