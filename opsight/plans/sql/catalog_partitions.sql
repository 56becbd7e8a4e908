WITH entries AS (
    SELECT instance_id, schema_name, table_name, partition_step, place,
        entry.name AS partition_name, entry.description, entry.table_rows,
        TRY_CAST(regexp_extract(entry.description, '^\d+$') AS BIGINT) AS n,
        TRY(CASE lower(regexp_extract(partition_expression, '^[^(]*?(\w+)\s*\(', 1))
            WHEN 'to_days' THEN TIMESTAMP '2024-01-01' + to_days((n - 739251)::INT)
            WHEN 'to_seconds' THEN make_timestamp((n - 62167219200) * 1000000)
            WHEN 'unix_timestamp' THEN make_timestamp(n * 1000000)
            WHEN 'year' THEN make_timestamp(n, 1, 1, 0, 0, 0)
        END) AS moment
    FROM catalog_tables, unnest(partition_list) WITH ORDINALITY AS listed(entry, place)
    WHERE entry.name <> ''
    QUALIFY place = min(place) OVER (PARTITION BY instance_id, schema_name, table_name, entry.name)
)
SELECT * EXCLUDE (n, moment),
    timezone('UTC', if(year(moment) BETWEEN 1 AND 9999, moment, NULL)) AS bound,
    TRY_CAST(regexp_extract(partition_name, '^p(\d+)$', 1) AS BIGINT) AS name_number,
    (place = min(place) FILTER (description = 'MAXVALUE') OVER own) IS TRUE AS is_catch_all,
    (place = max(place) FILTER (bound IS NOT NULL) OVER own) IS TRUE AS is_last_dated
FROM entries
WINDOW own AS (PARTITION BY instance_id, schema_name, table_name)
