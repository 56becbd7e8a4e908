WITH held AS (
    FROM {{grant_lines}} WHERE file_name = 'current.sql'
), cells AS (
    SELECT instance_id, user_name, host, schema_name, unnest([table_name, '*']) AS table_name
    FROM catalog_tables
    JOIN (SELECT DISTINCT instance_id, user_name, host FROM held) USING (instance_id)
), winners AS (
    SELECT instance_id, user_name, host, schema_name, table_name,
        coalesce(max(managed_rights), '') AS rights
    FROM (FROM held UNION ALL BY NAME FROM cells)
    GROUP BY ALL
)
SELECT * EXCLUDE (rights),
    contains(rights, 'SELECT') AS can_select, contains(rights, 'INSERT') AS can_insert,
    contains(rights, 'UPDATE') AS can_update, contains(rights, 'DELETE') AS can_delete
FROM winners
