WITH listed_columns AS (
    SELECT instance_id, schema_name, table_name, auto_increment, unnest(entry)
    FROM catalog_tables, unnest(column_list) WITH ORDINALITY AS listed(entry, place)
    QUALIFY place = min(place) OVER (PARTITION BY instance_id, schema_name, table_name, entry.name)
), widths (data_type, bits) AS (
    VALUES ('tinyint', 8), ('smallint', 16), ('mediumint', 24), ('int', 32), ('bigint', 64)
), keyed AS (
    SELECT instance_id, schema_name, table_name, auto_increment, name AS column_name, data_type,
        bits,
        (column_type LIKE '%unsigned') IS TRUE AS is_unsigned,
        (extra = 'auto_increment') IS TRUE AS is_auto,
        bool_or(column_names[1] = name) AS checked
    FROM listed_columns
    JOIN widths USING (data_type)
    JOIN {{catalog_indexes}} USING (instance_id, schema_name, table_name)
    WHERE list_contains(column_names, name)
    GROUP BY ALL
)
SELECT *, (1::HUGEINT << (bits - 1 + is_unsigned::INT)) - 1 AS type_limit FROM keyed
