WITH placed AS (
    SELECT *, upper_bound <= '2024-03-20' AS expired FROM {{partition_row_assignment}}
), newest AS (
    SELECT instance_id, partition_name, booking_id AS last_key
    FROM placed
    WHERE expired
    QUALIFY row_number()
        OVER (PARTITION BY instance_id ORDER BY upper_bound DESC, last_key DESC) = 1
)
SELECT instance_id, newest.partition_name, last_key,
    CASE WHEN last_key IS NULL THEN 'nothing' WHEN archived_booking_id = last_key THEN 'ok'
        ELSE 'not_ok' END AS verdict,
    count(*) FILTER (expired AND archived_booking_id = last_key) AS dropped_rows,
    count(*) - dropped_rows AS kept_rows
FROM placed LEFT JOIN newest USING (instance_id) LEFT JOIN instances USING (instance_id)
GROUP BY instance_id, newest.partition_name, last_key, archived_booking_id
