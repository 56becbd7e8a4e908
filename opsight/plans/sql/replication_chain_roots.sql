WITH RECURSIVE links AS (
    SELECT i.instance_id, s.instance_id AS parent
    FROM instances i LEFT JOIN instances s ON s.instance_id = i.source_id
), walks AS (
    SELECT instance_id, [instance_id] AS seen, parent FROM links
    UNION ALL
    SELECT w.instance_id, list_append(seen, w.parent), l.parent
    FROM walks w JOIN links l ON l.instance_id = w.parent
    WHERE NOT list_contains(seen, w.parent)
), paths AS (
    SELECT instance_id, (parent = instance_id) IS TRUE AS in_ring,
        if(parent IS NULL, seen, seen[:list_position(seen, parent)]) AS path
    FROM walks
    WHERE parent IS NULL OR list_contains(seen, parent)
), passed AS (
    SELECT instance_id, count(*) - 1 AS downstream
    FROM (SELECT unnest(path) AS instance_id FROM paths)
    GROUP BY ALL
)
SELECT instance_id, path[-1] AS root_id, (len(path) - 1)::INT AS depth, in_ring, downstream
FROM paths JOIN passed USING (instance_id)
