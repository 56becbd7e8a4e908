SELECT instance_id, schema_name, table_name,
    (row_number() OVER (PARTITION BY instance_id, schema_name, table_name ORDER BY place))::INT
        AS ordinal,
    partition_name, bound, resolved_at AS cutoff,
    if(schema_name = 'shop' AND table_name = 'bookings', coalesce(held, 0), NULL) AS saved_rows
FROM {{catalog_partitions}}
JOIN {{timespec_resolve}} USING (instance_id, schema_name, table_name)
LEFT JOIN (
    SELECT instance_id, partition_name, count(*) AS held
    FROM {{partition_row_assignment}} GROUP BY ALL
) USING (instance_id, partition_name)
WHERE setting = 'drop_before' AND bound < resolved_at
