WITH stranded AS (
    SELECT instance_id, booking_id, created_at, name_number, bound AS last_bound, step_months,
        step_secs,
        if(
            step_secs > 0,
            (epoch_us(created_at) - epoch_us(bound)) // 1000000 // step_secs,
            date_diff('month', bound, created_at) // step_months
        ) AS about
    FROM bookings
    JOIN {{partition_row_assignment}} USING (instance_id, booking_id)
    JOIN {{catalog_partitions}} USING (instance_id)
    JOIN {{calendar_steps}} USING (partition_step)
    WHERE placement = 'catch_all' AND schema_name = 'shop' AND table_name = 'bookings'
        AND is_last_dated AND name_number IS NOT NULL
), moved AS (
    SELECT *, last_bound + to_months((k * step_months)::INT) + to_seconds(k * step_secs) AS bound
    FROM (SELECT *, unnest([about, about + 1, about + 2]) AS k FROM stranded)
    WHERE bound > created_at
    QUALIFY k = min(k) OVER (PARTITION BY instance_id, booking_id)
)
SELECT instance_id, 'p' || (name_number::HUGEINT + k) AS partition_name, bound,
    count(*) AS moved_rows, min(booking_id) AS min_booking_id, max(booking_id) AS max_booking_id,
    (sum(count(*)) OVER (PARTITION BY instance_id))::BIGINT AS stranded_rows
FROM moved
GROUP BY instance_id, partition_name, bound
