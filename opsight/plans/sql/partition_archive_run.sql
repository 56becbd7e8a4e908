WITH placed AS {{partition_row_assignment}}, newest AS (
    SELECT instance_id, partition_name, booking_id AS last_key
    FROM placed
    WHERE upper_bound < '2024-03-25'
    QUALIFY row_number()
        OVER (PARTITION BY instance_id ORDER BY upper_bound DESC, last_key DESC) = 1
)
SELECT instance_id, newest.partition_name, last_key,
    CASE
        WHEN last_key IS NULL THEN 'nothing'
        WHEN archived_booking_id = last_key THEN 'already_archived'
        WHEN archived_booking_id > last_key THEN 'archive_ahead'
        ELSE 'archived'
    END AS decision,
    count(*) FILTER (booking_id <= last_key AND (booking_id <= archived_booking_id) IS NOT TRUE)
        AS copied_rows,
    copied_rows + count(*) FILTER (booking_id <= archived_booking_id) AS archive_rows
FROM placed LEFT JOIN newest USING (instance_id) LEFT JOIN instances USING (instance_id)
GROUP BY instance_id, newest.partition_name, last_key, archived_booking_id
