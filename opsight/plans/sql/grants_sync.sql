WITH winners AS (
    SELECT instance_id, user_name, host, schema_name, table_name,
        coalesce(max(managed_rights) FILTER (file_name = 'current.sql'), '') AS held,
        coalesce(max(managed_rights) FILTER (file_name = 'wanted.sql'), '') AS wanted
    FROM {{grant_lines}}
    WHERE instance_id IN (
        SELECT instance_id FROM tool_lines
        WHERE kind = 'grants' AND file_name IN ('current.sql', 'wanted.sql')
        GROUP BY ALL HAVING count(DISTINCT file_name) = 2
    )
    GROUP BY ALL
)
SELECT instance_id, user_name, host, schema_name, table_name,
    if(contains(wanted, name), 'GRANT', 'REVOKE') AS action,
    string_agg(name, ', ' ORDER BY place) AS privileges
FROM (
    SELECT *, unnest(['SELECT', 'INSERT', 'UPDATE', 'DELETE']) AS name, unnest(range(4)) AS place
    FROM winners
)
WHERE contains(wanted, name) <> contains(held, name)
GROUP BY ALL
