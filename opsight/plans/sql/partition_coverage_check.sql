SELECT instance_id, schema_name, table_name, max(bound) AS highest_bound,
    bool_or(is_catch_all) AS has_catch_all,
    CASE WHEN highest_bound IS NULL THEN 'UNKNOWN' WHEN highest_bound > '2024-07-17' THEN 'OK'
        ELSE 'CRITICAL' END AS status
FROM {{catalog_partitions}}
GROUP BY instance_id, schema_name, table_name
