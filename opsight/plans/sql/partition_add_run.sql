WITH starts AS (
    SELECT p.*, step_months, step_secs, resolved_at, c.place IS NOT NULL AS has_catch_all,
        (epoch(resolved_at) - epoch(p.bound))::BIGINT // (step_secs + step_months * 28 * 86400)
            AS most_steps
    FROM {{catalog_partitions}} p
    JOIN {{calendar_steps}} USING (partition_step)
    JOIN {{timespec_resolve}} USING (instance_id, schema_name, table_name)
    LEFT JOIN (FROM {{catalog_partitions}} WHERE is_catch_all) c
        USING (instance_id, schema_name, table_name)
    WHERE p.is_last_dated AND p.name_number IS NOT NULL AND setting = 'add_until'
        AND coalesce(c.table_rows, 0) <= 0
), added AS (
    SELECT * REPLACE (bound + to_months((k * step_months)::INT) + to_seconds(k * step_secs)
        AS bound)
    FROM (SELECT *, unnest(generate_series(1, most_steps + 2)) AS k FROM starts) s
    WHERE s.bound + to_months(((k - 1) * step_months)::INT) + to_seconds((k - 1) * step_secs)
        < resolved_at
), catch_alls AS (
    SELECT instance_id, schema_name, table_name, name_number, has_catch_all, max(k) + 1 AS k
    FROM added WHERE has_catch_all GROUP BY ALL
)
SELECT instance_id, schema_name, table_name, k::INT AS ordinal,
    'p' || (name_number::HUGEINT + k) AS partition_name, bound,
    if(has_catch_all, 'reorganize', 'add') AS action
FROM (FROM added UNION ALL BY NAME FROM catch_alls)
