SELECT instance_id, schema_name, table_name, entry.name AS index_name,
    [name FOR name IN coalesce(entry.column_names, []) IF name IS NOT NULL] AS column_names,
    entry.cardinalities
FROM catalog_tables, unnest(index_list) WITH ORDINALITY AS listed(entry, place)
WHERE entry.name <> ''
QUALIFY place = min(place) OVER (PARTITION BY instance_id, schema_name, table_name, entry.name)
