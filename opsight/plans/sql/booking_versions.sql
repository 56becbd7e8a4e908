-- Each copied booking, with step 0, and each removal and storage that the logs make after the copy.
WITH starts AS (
    SELECT instance_id, [number, snapshot_log.pos] AS copied_at
    FROM (
        SELECT *, TRY_CAST(regexp_extract(snapshot_log.file, '\.(\d+)$', 1) AS BIGINT) AS number
        FROM instances
    )
    WHERE number + snapshot_log.pos IS NOT NULL
), taken AS (
    SELECT *, row_number() OVER log_order AS change_no, max(commit_at) OVER log_order AS reached_at
    FROM (
        SELECT *, [TRY_CAST(regexp_extract(file_name, '\.(\d+)$', 1) AS BIGINT), commit_pos]
            AS place
        FROM {{binlog_row_changes}}
    ) JOIN starts USING (instance_id)
    WHERE schema_name = 'shop' AND table_name = 'bookings'
        AND list_count(place) = 2 AND place > copied_at
    WINDOW log_order AS (PARTITION BY instance_id ORDER BY place[1], file_name, line_no)
), sides AS (
    SELECT *, before_values AS v, false AS stored FROM taken WHERE before_values IS NOT NULL
    UNION ALL
    SELECT *, after_values, true FROM taken WHERE after_values IS NOT NULL
), typed AS (
    SELECT *,
        TRY_CAST(regexp_extract(v[1], '^-?\d+$') AS BIGINT) AS booking_id,
        TRY_CAST(regexp_extract(v[2], '^-?\d+$') AS BIGINT) AS customer_id,
        TRY_CAST(regexp_extract(v[3], '^-?\d+$') AS BIGINT) AS venue_id,
        v[4] AS status,
        TRY_CAST(regexp_extract(v[5], '^-?\d{1,10}(\.\d\d?)?$') AS DECIMAL(12, 2)) AS amount,
        v[6] AS note,
        timezone('UTC', try_strptime(
            regexp_extract(v[7], '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S'
        )) AS created_at
    FROM sides
)
SELECT
    instance_id, booking_id, customer_id, venue_id, status, amount, note, created_at,
    copied_at, place, stored, 2 * change_no + stored::INT AS step, commit_at, reached_at
FROM typed
QUALIFY bool_and(len(v) = 7 AND booking_id IS NOT NULL AND list_count(v) = list_count([
    booking_id::TEXT, customer_id::TEXT, venue_id::TEXT, status, amount::TEXT,
    note, created_at::TEXT
])) OVER (PARTITION BY instance_id, change_no)
UNION ALL BY NAME
SELECT *, copied_at AS place, true AS stored, 0 AS step
FROM bookings JOIN starts USING (instance_id)
