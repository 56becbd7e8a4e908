WITH tried AS (
    SELECT *, CASE WHEN bound > created_at THEN 1 WHEN is_catch_all THEN 2 WHEN place > 0 THEN 3
        ELSE 4 END AS fit
    FROM bookings
    LEFT JOIN (FROM {{catalog_partitions}} WHERE schema_name = 'shop' AND table_name = 'bookings')
        USING (instance_id)
)
SELECT instance_id, booking_id,
    if(fit <= 2, partition_name, NULL) AS partition_name,
    ['dated', 'catch_all', 'no_partition', 'unpartitioned'][fit] AS placement,
    if(fit = 1, bound, NULL) AS upper_bound
FROM tried
QUALIFY row_number() OVER (PARTITION BY instance_id, booking_id ORDER BY fit, place) = 1
